-- The supplied figures of listed funds, described as in the master.
SELECT p.* REPLACE (m.scheme_name AS scheme_name, m.fund_house AS fund_house, m.category AS category)
FROM clean_performance p JOIN fund_master m USING (amfi_code)
