SELECT fund_id * 4000000 + date_id AS nav_id, fund_id, date_id, nav
FROM combine_nav_sources JOIN dim_fund USING (amfi_code) JOIN dim_date USING (date)
