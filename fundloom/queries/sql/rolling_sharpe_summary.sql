WITH recent AS (
    SELECT amfi_code, scheme_name, r.rolling_sharpe AS ratio
    FROM rolling_sharpe r
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY date DESC) <= 252
)
SELECT amfi_code, scheme_name, count(*) AS value_count,
    round_even(round(avg(ratio) * 1e3, 6), 0) / 1e3 AS mean_sharpe,
    round_even(round(stddev_samp(ratio) * 1e3, 6), 0) / 1e3 AS std_sharpe,
    round_even(round(min(ratio) * 1e3, 6), 0) / 1e3 AS min_sharpe,
    round_even(round(quantile_cont(ratio, 0.25) * 1e3, 6), 0) / 1e3 AS q1,
    round_even(round(quantile_cont(ratio, 0.5) * 1e3, 6), 0) / 1e3 AS median,
    round_even(round(quantile_cont(ratio, 0.75) * 1e3, 6), 0) / 1e3 AS q3,
    round_even(round(max(ratio) * 1e3, 6), 0) / 1e3 AS max_sharpe
FROM recent
GROUP BY amfi_code, scheme_name
