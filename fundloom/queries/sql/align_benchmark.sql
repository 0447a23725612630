WITH wanted AS (
    SELECT *, unnest(['NIFTY50', 'NIFTY100']) AS index_name FROM daily_returns WHERE daily_return IS NOT NULL
)
SELECT amfi_code, w.index_name, w.date, daily_return AS fund_return,
    pow(close_value / lag(close_value) OVER history, 1 / (w.date - lag(w.date) OVER history)) - 1 AS bench_return
FROM wanted w ASOF LEFT JOIN usable_closes c ON w.index_name = c.index_name AND w.date >= c.date
WINDOW history AS (PARTITION BY amfi_code, w.index_name ORDER BY w.date)
QUALIFY bench_return IS NOT NULL
