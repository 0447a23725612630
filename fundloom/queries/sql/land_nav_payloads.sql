SELECT p.amfi_code, count(*) AS payload_count, count(*) - count(a.seq) AS rejected_count, max(a.seq) AS landed_seq,
    'nav_history_' || max(a.amfi_code) || '.csv' AS file_name,
    arg_max(json_array_length(a.payload, '$.data'), a.seq)::BIGINT AS row_count
FROM nav_payloads p LEFT JOIN accepted_payloads a ON a.seq = p.seq
WHERE p.amfi_code IS NOT NULL
GROUP BY p.amfi_code
