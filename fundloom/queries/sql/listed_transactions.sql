-- The clean transactions of known investors in listed funds.
SELECT t.*, m.scheme_name, m.fund_house
FROM clean_transactions t JOIN fund_master m USING (amfi_code)
WHERE investor_id IS NOT NULL
