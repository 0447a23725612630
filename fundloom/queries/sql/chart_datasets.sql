SELECT 'nav_trend' AS dataset, count(*) AS row_count FROM nav_trend
UNION ALL SELECT 'rolling_nav_mean', count(*) FROM rolling_nav_mean
UNION ALL SELECT 'return_correlation', count(*) FROM return_correlation
UNION ALL SELECT 'aum_by_house_year', count(*) FROM aum_by_house_year
UNION ALL SELECT 'top_fund_houses', count(*) FROM top_fund_houses
UNION ALL SELECT 'sip_trend', count(*) FROM sip_trend
UNION ALL SELECT 'category_inflow_matrix', count(*) FROM category_inflow_matrix
UNION ALL SELECT 'folio_growth', count(*) FROM folio_growth
UNION ALL SELECT 'demographic_split', count(*) FROM demographic_split
UNION ALL SELECT 'sip_amount_by_age', count(*) FROM sip_amount_by_age
UNION ALL SELECT 'sip_by_state', count(*) FROM sip_by_state
UNION ALL SELECT 'sector_allocation', count(*) FROM sector_allocation
