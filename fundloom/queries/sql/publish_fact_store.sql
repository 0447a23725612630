WITH facts AS (
    SELECT 'fact_transactions' AS table_name, amfi_code, transaction_date AS date, investor_id, amount_inr
    FROM listed_transactions
    UNION ALL SELECT 'fact_nav', amfi_code, date, NULL, NULL FROM combine_nav_sources JOIN fund_master USING (amfi_code)
)
SELECT table_name, strftime(date, '%Y-%m') AS month, count(*) AS row_count, count(DISTINCT amfi_code) AS fund_count,
    nullif(count(DISTINCT investor_id), 0) AS investor_count, min(date) AS first_date, max(date) AS last_date,
    sum(amount_inr) AS total_amount_inr
FROM facts
GROUP BY ALL
