WITH grid AS (
    SELECT amfi_code, last_day(unnest((
        SELECT generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH) FROM clean_nav
    ))) AS target_date
    FROM (SELECT DISTINCT amfi_code FROM clean_nav)
)
SELECT g.amfi_code, target_date, date AS nav_date, nav, (target_date - date)::INTEGER AS age_days
FROM grid g ASOF JOIN clean_nav p ON g.amfi_code = p.amfi_code AND target_date >= date
