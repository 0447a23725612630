WITH outcomes AS (
    SELECT 'nav_history' AS dataset,
        CASE WHEN p.date IS NULL THEN 'bad_date' WHEN p.amfi_code IS NULL THEN 'missing_code'
             WHEN f.nav IS NULL THEN 'unfilled' WHEN f.delivery > 1 THEN 'duplicate'
             WHEN f.nav <= 0 THEN 'non_positive' ELSE 'kept' END AS rule, 1 AS n
    FROM parsed_nav p LEFT JOIN filled_nav f USING (seq)
    UNION ALL
    SELECT 'investor_transactions', coalesce(defect, if(kyc_repaired, 'kyc_repaired', 'kept')), 1
    FROM validated_transactions
    UNION ALL
    SELECT 'nav_history', unnest(['bad_date', 'missing_code', 'unfilled', 'duplicate', 'non_positive', 'kept']), 0
    UNION ALL
    SELECT 'investor_transactions', unnest(['bad_type', 'bad_amount', 'bad_date', 'kyc_repaired', 'kept']), 0
)
SELECT dataset, rule, sum(n)::BIGINT AS row_count FROM outcomes GROUP BY ALL
