SELECT 'dim_fund' AS table_name, count(*) AS row_count FROM dim_fund
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_investor', count(*) FROM dim_investor
UNION ALL SELECT 'fact_nav', count(*) FROM fact_nav
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
UNION ALL SELECT 'fact_performance', count(*) FROM fact_performance
UNION ALL SELECT unnest(['dim_location', 'fact_aum']), 0
