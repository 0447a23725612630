-- The feed's responses that name a fund and hold a list of prices.
SELECT * FROM nav_payloads
WHERE amfi_code IS NOT NULL AND json_type(if(json_valid(payload), payload, NULL), '$.data') = 'ARRAY'
