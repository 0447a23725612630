SELECT * EXCLUDE (kyc_repaired, defect) REPLACE (if(kyc_repaired, 'Pending', kyc_status) AS kyc_status)
FROM validated_transactions
WHERE defect IS NULL
