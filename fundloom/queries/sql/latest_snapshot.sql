SELECT * FROM portfolio_holdings QUALIFY portfolio_date = max(portfolio_date) OVER ()
