WITH sectors AS (
    SELECT amfi_code, portfolio_date, sum(if(isfinite(weight_pct), weight_pct, 0)) AS weight
    FROM portfolio_holdings
    WHERE amfi_code IS NOT NULL AND portfolio_date IS NOT NULL
    GROUP BY amfi_code, portfolio_date, coalesce(sector, 'Unknown')
), shares AS (
    SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY amfi_code, portfolio_date), 0) AS part FROM sectors
), snapshots AS (
    SELECT amfi_code, portfolio_date, count(*) AS sector_count, sum(part * part) AS sector_hhi FROM shares GROUP BY ALL
)
SELECT *, lag(portfolio_date) OVER history AS previous_date, lag(sector_hhi) OVER history AS previous_sector_hhi
FROM snapshots
WINDOW history AS (PARTITION BY amfi_code ORDER BY portfolio_date)
