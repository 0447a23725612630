SELECT count(daily_return) AS return_count,
    round_even(round(avg(daily_return) * 1e6, 6), 0) / 1e6 AS mean_return,
    round_even(round(stddev_samp(daily_return) * 1e6, 6), 0) / 1e6 AS std_return,
    round_even(round(min(daily_return) * 1e6, 6), 0) / 1e6 AS min_return,
    round_even(round(quantile_cont(daily_return, 0.01) * 1e6, 6), 0) / 1e6 AS p01,
    round_even(round(quantile_cont(daily_return, 0.05) * 1e6, 6), 0) / 1e6 AS p05,
    round_even(round(quantile_cont(daily_return, 0.25) * 1e6, 6), 0) / 1e6 AS p25,
    round_even(round(quantile_cont(daily_return, 0.5) * 1e6, 6), 0) / 1e6 AS p50,
    round_even(round(quantile_cont(daily_return, 0.75) * 1e6, 6), 0) / 1e6 AS p75,
    round_even(round(quantile_cont(daily_return, 0.95) * 1e6, 6), 0) / 1e6 AS p95,
    round_even(round(quantile_cont(daily_return, 0.99) * 1e6, 6), 0) / 1e6 AS p99,
    round_even(round(max(daily_return) * 1e6, 6), 0) / 1e6 AS max_return
FROM daily_returns
