WITH lives AS (
    SELECT amfi_code, min(date) AS born, max(date) AS ended FROM clean_nav GROUP BY ALL
), grid AS (
    SELECT amfi_code, date FROM lives JOIN (SELECT DISTINCT date FROM clean_nav) ON date BETWEEN born AND ended
), moves AS (
    SELECT g.amfi_code, g.date, nav / lag(nav) OVER (PARTITION BY g.amfi_code ORDER BY g.date) - 1 AS outcome
    FROM grid g ASOF JOIN clean_nav p ON g.amfi_code = p.amfi_code AND g.date >= p.date
    QUALIFY outcome IS NOT NULL
), windows AS (
    SELECT amfi_code, outcome, list_sort(list(outcome) OVER (
        PARTITION BY amfi_code ORDER BY date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )) AS sorted
    FROM moves
    QUALIFY date - 365 >= min(date) OVER (PARTITION BY amfi_code)
), tests AS (
    SELECT amfi_code, outcome, 0.05::DOUBLE * (len(sorted) - 1) AS place, sorted[floor(place)::INT + 1] AS below,
        below + (sorted[ceil(place)::INT + 1] - below) * (place - floor(place)) AS threshold
    FROM windows
)
SELECT amfi_code, count(threshold) AS tested_days, count(*) FILTER (outcome < threshold) AS breach_count,
    breach_count / nullif(tested_days, 0) * 100 AS breach_pct, avg(threshold) * 100 AS mean_var_95_pct,
    avg(outcome) FILTER (outcome < threshold) * 100 AS mean_breach_return_pct
FROM lives LEFT JOIN tests USING (amfi_code)
GROUP BY amfi_code
