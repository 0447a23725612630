SELECT *, year(min(transaction_date) OVER (PARTITION BY investor_id))::INTEGER AS cohort_year
FROM clean_transactions
WHERE investor_id IS NOT NULL
