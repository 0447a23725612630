-- Any positive, distinct values will do for transaction_id.
SELECT seq, row_number() OVER (ORDER BY seq) AS transaction_id, i.investor_id, investor_code, fund_id, date_id,
    transaction_type, amount_inr, payment_mode
FROM clean_transactions t
JOIN dim_investor i ON i.investor_code = t.investor_id
JOIN dim_fund USING (amfi_code)
JOIN dim_date ON date = transaction_date
