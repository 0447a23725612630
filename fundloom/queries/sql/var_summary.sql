SELECT 'grade' AS scope, risk_grade, count(*) AS fund_count, avg(var_95_pct) AS mean_var_95_pct,
    avg(cvar_95_pct) AS mean_cvar_95_pct, min(var_95_pct) AS worst_var_95_pct
FROM var_cvar_report
WHERE risk_grade IS NOT NULL
GROUP BY risk_grade
UNION ALL
SELECT 'overall', 'All', count(*), avg(var_95_pct), avg(cvar_95_pct), min(var_95_pct) FROM var_cvar_report
