-- Every transaction standardised, with the first test that it fails.
WITH typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') THEN try_strptime(transaction_date, '%Y-%m-%d')
         WHEN regexp_full_match(transaction_date, '\d\d-\d\d-\d{4}') THEN try_strptime(transaction_date, '%d-%m-%Y')
    END::DATE AS transaction_date,
    CASE lower(regexp_replace(transaction_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption'
    END AS transaction_type,
    regexp_replace(kyc_status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS kyc_status)
  FROM investor_transactions
)
SELECT *, NOT coalesce(kyc_status IN ('Verified', 'Pending', 'Rejected'), false) AS kyc_repaired,
    CASE WHEN transaction_type IS NULL THEN 'bad_type'
         WHEN NOT coalesce(isfinite(amount_inr) AND amount_inr > 0, false) THEN 'bad_amount'
         WHEN transaction_date IS NULL THEN 'bad_date' END AS defect
FROM typed
