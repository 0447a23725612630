WITH cuts AS (
    SELECT last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH) AS cut_date, max(date) AS last_priced
    FROM clean_nav GROUP BY 1 QUALIFY cut_date < max(cut_date) OVER ()
), days AS (
    SELECT r.*, bench_return, nav / max(nav) OVER (PARTITION BY r.amfi_code ORDER BY r.date) - 1 AS fall
    FROM daily_returns r
    LEFT JOIN align_benchmark b ON r.amfi_code = b.amfi_code AND r.date = b.date AND index_name = 'NIFTY100'
), metrics AS (
    SELECT cut_date, amfi_code, arg_max(nav, date) AS price,
        pow(price / arg_max(nav, date) FILTER (date <= last_priced - INTERVAL 3 YEAR), 1 / 3) - 1 AS growth,
        (avg(daily_return) - 0.065 / 252) / nullif(stddev_pop(daily_return), 0) AS sharpe,
        if(min(bench_return) < max(bench_return), regr_intercept(daily_return, bench_return), NULL) AS alpha,
        min(fall) AS drawdown
    FROM days JOIN cuts ON date <= cut_date
    GROUP BY cut_date, amfi_code
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY cut_date) AS n,
        30 * rank() OVER (PARTITION BY cut_date ORDER BY growth DESC)
        + 25 * rank() OVER (PARTITION BY cut_date ORDER BY sharpe DESC)
        + 20 * rank() OVER (PARTITION BY cut_date ORDER BY alpha DESC)
        + 15 * rank() OVER (PARTITION BY cut_date ORDER BY if(isfinite(expense_ratio_pct), expense_ratio_pct, NULL))
        + 10 * rank() OVER (PARTITION BY cut_date ORDER BY drawdown) AS ranks
    FROM metrics LEFT JOIN fund_master USING (amfi_code)
), scored AS (
    SELECT cut_date, r.amfi_code, (100 * n - ranks) / (n - 1) AS score,
        rank() OVER (PARTITION BY cut_date ORDER BY ranks)::INTEGER AS score_rank,
        count(*) OVER (PARTITION BY cut_date) AS funds, (nav / price - 1) * 100 AS forward_return_pct
    FROM ranked r ASOF JOIN clean_nav p ON r.amfi_code = p.amfi_code AND last_day(cut_date + INTERVAL 3 MONTH) >= date
    WHERE n > 1 AND isfinite(growth + sharpe + alpha + expense_ratio_pct)
)
SELECT cut_date, amfi_code, score, score_rank, quintile, forward_return_pct,
    avg(forward_return_pct) OVER (PARTITION BY cut_date, quintile) AS quintile_return_pct
FROM (SELECT *, (1 + 5 * (score_rank - 1) // funds)::INTEGER AS quintile FROM scored)
