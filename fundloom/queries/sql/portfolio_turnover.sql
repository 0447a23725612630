WITH shares AS (
    SELECT amfi_code, portfolio_date AS day, stock_symbol,
        sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY amfi_code, portfolio_date) AS share
    FROM portfolio_holdings
    WHERE amfi_code IS NOT NULL AND portfolio_date IS NOT NULL AND stock_symbol IS NOT NULL
        AND isfinite(weight_pct) AND weight_pct > 0
    GROUP BY amfi_code, portfolio_date, stock_symbol
), pairs AS (
    SELECT amfi_code, day AS portfolio_date, lag(day) OVER (PARTITION BY amfi_code ORDER BY day) AS previous_date
    FROM (SELECT DISTINCT amfi_code, day FROM shares)
    QUALIFY previous_date IS NOT NULL
), stocks AS (
    SELECT amfi_code, portfolio_date, previous_date, stock_symbol, sum(if(day = portfolio_date, share, 0)) AS held,
        sum(if(day = previous_date, share, 0)) AS was_held
    FROM pairs JOIN shares USING (amfi_code) WHERE day IN (portfolio_date, previous_date) GROUP BY ALL
)
SELECT amfi_code, portfolio_date, previous_date, round(sum(abs(held - was_held)) * 50, 9) AS turnover_pct,
    count(*) FILTER (was_held = 0) AS stocks_added, count(*) FILTER (held = 0) AS stocks_dropped,
    count(*) FILTER (held > 0 AND was_held > 0) AS stocks_kept
FROM stocks
GROUP BY ALL
