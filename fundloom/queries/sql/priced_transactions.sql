-- Transactions with an investor and a fund at the fund's last price by their day. Redemptions are negative.
SELECT seq, investor_id, t.amfi_code, transaction_date, nav,
    if(transaction_type = 'Redemption', -amount_inr, amount_inr) AS paid_in
FROM clean_transactions t ASOF LEFT JOIN clean_nav p ON t.amfi_code = p.amfi_code AND transaction_date >= date
WHERE investor_id IS NOT NULL AND t.amfi_code IS NOT NULL
