WITH figures AS (
    SELECT 'return_1yr_pct' AS column_name, return_1yr_pct AS value FROM clean_performance
    UNION ALL SELECT 'return_3yr_pct' AS column_name, return_3yr_pct AS value FROM clean_performance
    UNION ALL SELECT 'return_5yr_pct' AS column_name, return_5yr_pct AS value FROM clean_performance
    UNION ALL SELECT 'expense_ratio_pct' AS column_name, expense_ratio_pct AS value FROM clean_performance
), rules(column_name, rule) AS (
    VALUES ('return_1yr_pct', 'missing'), ('return_3yr_pct', 'missing'), ('return_5yr_pct', 'missing'),
           ('return_1yr_pct', 'extreme'), ('return_3yr_pct', 'extreme'), ('return_5yr_pct', 'extreme'),
           ('expense_ratio_pct', 'out_of_range')
)
SELECT r.column_name, rule,
    count(f.column_name) FILTER (CASE rule WHEN 'missing' THEN value IS NULL WHEN 'extreme' THEN abs(value) > 100
                                           ELSE value < 0.1 OR value > 2.5 END) AS row_count,
    min(value) AS min_value, max(value) AS max_value
FROM rules r LEFT JOIN figures f ON f.column_name = r.column_name
GROUP BY r.column_name, rule
