WITH tails AS (
    SELECT amfi_code, quantile_cont(simple_return, 0.05) AS threshold FROM aligned_returns GROUP BY ALL
), risks AS (
    SELECT amfi_code, avg(simple_return) * 100 AS returns_mean_daily_pct,
        stddev_samp(simple_return) * 100 AS returns_std_daily_pct, max(threshold) * 100 AS var_95_pct,
        avg(simple_return) FILTER (simple_return <= threshold) * 100 AS cvar_95_pct
    FROM aligned_returns JOIN tails USING (amfi_code)
    GROUP BY amfi_code
)
SELECT amfi_code, m.scheme_name, m.fund_house, m.category, m.risk_category AS risk_grade, returns_mean_daily_pct,
    returns_std_daily_pct, var_95_pct, cvar_95_pct, sharpe_ratio, max_drawdown_pct
FROM risks LEFT JOIN fund_master m USING (amfi_code) LEFT JOIN clean_performance USING (amfi_code)
