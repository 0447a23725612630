WITH prices AS (SELECT *, max(date) OVER () AS last_date FROM clean_nav)
SELECT amfi_code,
    pow(arg_max(nav, date) / arg_max(nav, date) FILTER (date <= last_date - INTERVAL 1 YEAR), 1 / 1) - 1 AS cagr_1yr,
    pow(arg_max(nav, date) / arg_max(nav, date) FILTER (date <= last_date - INTERVAL 3 YEAR), 1 / 3) - 1 AS cagr_3yr,
    pow(arg_max(nav, date) / arg_max(nav, date) FILTER (date <= last_date - INTERVAL 5 YEAR), 1 / 5) - 1 AS cagr_5yr
FROM prices
GROUP BY amfi_code
