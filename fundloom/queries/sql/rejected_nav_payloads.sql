SELECT seq, amfi_code, payload,
    CASE WHEN amfi_code IS NULL THEN 'missing_code'
         WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty_body'
         WHEN json_type(if(json_valid(payload), payload, NULL)) IS DISTINCT FROM 'OBJECT' THEN 'not_a_json_object'
         ELSE 'no_price_list' END AS reason
FROM nav_payloads ANTI JOIN accepted_payloads USING (seq)
