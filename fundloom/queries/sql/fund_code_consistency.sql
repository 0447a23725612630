WITH codes AS (
    SELECT amfi_code FROM fund_master UNION SELECT amfi_code FROM nav_history
    UNION SELECT amfi_code FROM investor_transactions UNION SELECT amfi_code FROM scheme_performance
    UNION SELECT amfi_code FROM portfolio_holdings
), counted AS (
    SELECT amfi_code,
        (SELECT count(*) FROM nav_history x WHERE x.amfi_code = c.amfi_code) AS nav_rows,
        (SELECT count(*) FROM investor_transactions x WHERE x.amfi_code = c.amfi_code) AS transaction_rows,
        (SELECT count(*) FROM scheme_performance x WHERE x.amfi_code = c.amfi_code) AS performance_rows,
        (SELECT count(*) FROM portfolio_holdings x WHERE x.amfi_code = c.amfi_code) AS holding_rows
    FROM codes c
    WHERE amfi_code IS NOT NULL
)
SELECT amfi_code,
    CASE WHEN amfi_code NOT IN (SELECT amfi_code FROM fund_master) THEN 'not_in_master'
         WHEN nav_rows = 0 THEN 'no_nav' ELSE 'ok' END AS status,
    nav_rows, transaction_rows, performance_rows, holding_rows
FROM counted
