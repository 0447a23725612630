WITH usable AS (
    SELECT amfi_code, portfolio_date AS day, stock_symbol, coalesce(sector, 'Unknown') AS sector, weight_pct,
        current_price_inr
    FROM portfolio_holdings
    WHERE amfi_code IS NOT NULL AND portfolio_date IS NOT NULL AND stock_symbol IS NOT NULL
        AND isfinite(weight_pct) AND weight_pct > 0
), periods AS (
    SELECT day AS start_date, lead(day) OVER (ORDER BY day) AS end_date FROM (SELECT DISTINCT day FROM usable)
), prices AS (
    SELECT stock_symbol, day, median(current_price_inr) AS price
    FROM usable WHERE isfinite(current_price_inr) AND current_price_inr > 0 GROUP BY ALL
), held AS (
    SELECT amfi_code, start_date, end_date, sector,
        sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY amfi_code, start_date) AS w,
        sum(weight_pct * (closing.price / opening.price - 1)) / sum(weight_pct) AS r
    FROM usable u JOIN periods ON u.day = start_date
    JOIN prices opening ON opening.stock_symbol = u.stock_symbol AND opening.day = start_date
    JOIN prices closing ON closing.stock_symbol = u.stock_symbol AND closing.day = end_date
    GROUP BY amfi_code, start_date, end_date, sector
), grid AS (
    SELECT amfi_code, start_date, end_date, sector, coalesce(w, 0) AS fund_weight, r AS fund_return,
        avg(coalesce(w, 0)) OVER market AS market_weight, sum(w * r) OVER market / sum(w) OVER market AS market_return
    FROM (SELECT DISTINCT amfi_code, start_date, end_date FROM held)
    JOIN (SELECT DISTINCT start_date, sector FROM held) USING (start_date)
    LEFT JOIN held USING (amfi_code, start_date, end_date, sector)
    WINDOW market AS (PARTITION BY start_date, sector)
)
SELECT * EXCLUDE (total), round((fund_weight - market_weight) * (market_return - total), 9) AS allocation_effect,
    round(coalesce(fund_weight * (fund_return - market_return), 0), 9) AS selection_effect
FROM (SELECT *, sum(market_weight * market_return) OVER (PARTITION BY amfi_code, start_date) AS total FROM grid)
