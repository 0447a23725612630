WITH days AS (
    SELECT *, lag(date) OVER history AS previous_date, count(daily_return) OVER earlier AS known,
        list(daily_return) OVER earlier AS recent,
        row_number() OVER history - row_number() OVER (PARTITION BY amfi_code, nav ORDER BY date) AS run
    FROM daily_returns
    WINDOW history AS (PARTITION BY amfi_code ORDER BY date),
        earlier AS (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
), spreads AS (
    SELECT *, list_median([abs(value - middle) FOR value IN recent]) AS spread
    FROM (SELECT *, list_median(recent) AS middle FROM days WHERE known = 60)
)
SELECT amfi_code, 'gap' AS alert, previous_date AS start_date, date AS end_date, (date - previous_date)::DOUBLE AS size
FROM days WHERE size > 7
UNION ALL
SELECT amfi_code, 'stopped', max(date), max(max(date)) OVER (), max(max(date)) OVER () - max(date) AS size
FROM days GROUP BY amfi_code QUALIFY size > 7
UNION ALL
SELECT amfi_code, 'frozen', min(date), max(date), count(*) FROM days GROUP BY amfi_code, nav, run HAVING count(*) >= 5
UNION ALL
SELECT amfi_code, 'jump', previous_date, date, (daily_return - middle) / spread AS size
FROM spreads WHERE spread > 1e-12 AND abs(size) > 8
