WITH moments AS (
    SELECT amfi_code, avg(daily_return) AS mean, stddev_pop(daily_return) AS spread,
        stddev_pop(daily_return) FILTER (daily_return < 0) AS downside_std
    FROM daily_returns
    GROUP BY amfi_code
)
SELECT amfi_code, mean AS mean_daily_return, spread AS std_daily_return,
    (mean - 0.065 / 252) / nullif(spread, 0) * sqrt(252) AS sharpe_ratio,
    (mean - 0.065 / 252) / nullif(downside_std, 0) * sqrt(252) AS sortino_ratio, downside_std
FROM moments
