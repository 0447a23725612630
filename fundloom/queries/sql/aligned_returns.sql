WITH funds AS (
    SELECT amfi_code, min(date) AS first_date FROM clean_nav GROUP BY ALL
), grid AS (
    SELECT amfi_code, unnest((SELECT list(DISTINCT date) FROM clean_nav)) AS date FROM funds
)
SELECT g.amfi_code, g.date, nav / lag(nav) OVER (PARTITION BY g.amfi_code ORDER BY g.date) - 1 AS simple_return
FROM grid g ASOF JOIN clean_nav p ON g.amfi_code = p.amfi_code AND g.date >= p.date
QUALIFY g.date > (SELECT max(first_date) FROM funds)
