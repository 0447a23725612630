SELECT appetite, count(*) OVER picks AS pick_count, amfi_code AS top_amfi_code, scheme_name AS top_scheme_name,
    sharpe_ratio AS top_sharpe_ratio, std_dev_ann_pct AS top_std_dev_ann_pct, return_1yr_pct AS top_return_1yr_pct,
    expense_ratio_pct AS top_expense_ratio_pct, aum_crore AS top_aum_crore,
    avg(sharpe_ratio) OVER picks AS mean_sharpe_ratio, avg(std_dev_ann_pct) OVER picks AS mean_std_dev_ann_pct
FROM recommend_funds
WINDOW picks AS (PARTITION BY appetite)
QUALIFY rank = 1
