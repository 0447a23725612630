WITH wanted AS (
    SELECT amfi_code, unnest(['NIFTY50', 'NIFTY100']) AS index_name FROM (SELECT DISTINCT amfi_code FROM clean_nav)
), errors AS (
    SELECT amfi_code, index_name, count(date) AS n_obs,
        if(count(date) >= 2, stddev_pop(fund_return - bench_return) * sqrt(252), NULL) AS error
    FROM wanted LEFT JOIN align_benchmark USING (amfi_code, index_name)
    GROUP BY ALL
)
SELECT amfi_code, index_name, error AS tracking_error, error * 100 AS tracking_error_pct, n_obs FROM errors
