SELECT row_number() OVER (ORDER BY max_gap_days DESC, investor_id)::INTEGER AS rank, investor_id,
    investment_transaction_count, max_gap_days, total_investment_amount_inr
FROM investment_continuity
WHERE at_risk_flag = 'YES'
QUALIFY rank <= 10
