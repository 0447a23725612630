WITH n AS (
    SELECT true AS raw, amfi_code, date, nav FROM parsed_nav UNION ALL SELECT false, * FROM clean_nav
), t AS (
    SELECT true AS raw, v.investor_id, v.amfi_code, v.transaction_date, r.transaction_type,
        if(isfinite(v.amount_inr), v.amount_inr, NULL) AS amount_inr
    FROM validated_transactions v JOIN investor_transactions r USING (seq)
    UNION ALL
    SELECT false, investor_id, amfi_code, transaction_date, transaction_type, amount_inr FROM clean_transactions
), m AS (SELECT unnest([true, false]) AS raw, * FROM fund_master
), p AS (SELECT unnest([true, false]) AS raw, * FROM scheme_performance
), tests(table_name, rule, raw, broken) AS (
    SELECT 'fund_master', 'not_null', raw, amfi_code IS NULL OR scheme_name IS NULL OR fund_house IS NULL FROM m
    UNION ALL SELECT 'fund_master', 'unique', raw,
        amfi_code IS NOT NULL AND row_number() OVER (PARTITION BY raw, amfi_code) > 1 FROM m
    UNION ALL SELECT 'nav_history', 'not_null', raw, amfi_code IS NULL OR date IS NULL OR nav IS NULL FROM n
    UNION ALL SELECT 'nav_history', 'unique', raw,
        amfi_code IS NOT NULL AND date IS NOT NULL AND row_number() OVER (PARTITION BY raw, amfi_code, date) > 1 FROM n
    UNION ALL SELECT 'nav_history', 'positive', raw, nav <= 0 FROM n
    UNION ALL SELECT 'nav_history', 'fund_key', raw,
        amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM m) FROM n
    UNION ALL SELECT 'investor_transactions', 'not_null', raw, investor_id IS NULL OR amfi_code IS NULL
        OR transaction_date IS NULL OR transaction_type IS NULL OR amount_inr IS NULL FROM t
    UNION ALL SELECT 'investor_transactions', 'positive', raw, amount_inr <= 0 FROM t
    UNION ALL SELECT 'investor_transactions', 'fund_key', raw,
        amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM m) FROM t
    UNION ALL SELECT 'scheme_performance', 'fund_key', raw, amfi_code NOT IN (SELECT amfi_code FROM m) FROM p
    UNION ALL SELECT 'fund_master', unnest(['not_null', 'unique']), true, false
    UNION ALL SELECT 'nav_history', unnest(['not_null', 'unique', 'positive', 'fund_key']), true, false
    UNION ALL SELECT 'investor_transactions', unnest(['not_null', 'positive', 'fund_key']), true, false
    UNION ALL SELECT 'scheme_performance', 'fund_key', true, false
)
SELECT table_name, rule, count(*) FILTER (broken AND raw) AS raw_violations,
    count(*) FILTER (broken AND NOT raw) AS clean_violations
FROM tests
GROUP BY ALL
