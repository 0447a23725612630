WITH sides AS (
    SELECT amfi_code, index_name,
        count(*) FILTER (bench_return > 0) AS up_days,
        100 * avg(fund_return) FILTER (bench_return > 0) / avg(bench_return) FILTER (bench_return > 0)
            AS up_capture_pct,
        count(*) FILTER (bench_return < 0) AS down_days,
        100 * avg(fund_return) FILTER (bench_return < 0) / avg(bench_return) FILTER (bench_return < 0)
            AS down_capture_pct
    FROM tracking_error LEFT JOIN align_benchmark USING (amfi_code, index_name)
    GROUP BY ALL
)
SELECT *, if(down_capture_pct > 0, up_capture_pct / down_capture_pct, NULL) AS capture_ratio FROM sides
