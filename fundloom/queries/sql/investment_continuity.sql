WITH payments AS (
    SELECT investor_id, amount_inr,
        (transaction_date - lag(transaction_date) OVER (PARTITION BY investor_id ORDER BY transaction_date))::INTEGER
            AS gap
    FROM clean_transactions
    WHERE investor_id IS NOT NULL AND transaction_type = 'Lumpsum'
)
SELECT investor_id, count(*) AS investment_transaction_count, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days,
    min(gap) AS min_gap_days, if(max(gap) > 35, 'YES', 'NO') AS at_risk_flag,
    sum(amount_inr) AS total_investment_amount_inr
FROM payments
GROUP BY investor_id
HAVING count(*) >= 6
