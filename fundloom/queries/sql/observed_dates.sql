SELECT date FROM combine_nav_sources UNION SELECT transaction_date FROM clean_transactions
