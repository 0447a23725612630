WITH figures AS (
    SELECT *, list_transform(
        [return_1yr_pct, return_3yr_pct, return_5yr_pct, benchmark_3yr_pct, alpha, beta, sharpe_ratio, sortino_ratio,
         std_dev_ann_pct, max_drawdown_pct, aum_crore, expense_ratio_pct, morningstar_rating],
        lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS v
    FROM scheme_performance
)
SELECT amfi_code, scheme_name, fund_house, category, plan, v[1] AS return_1yr_pct, v[2] AS return_3yr_pct,
    v[3] AS return_5yr_pct, v[4] AS benchmark_3yr_pct, v[5] AS alpha, v[6] AS beta, v[7] AS sharpe_ratio,
    v[8] AS sortino_ratio, v[9] AS std_dev_ann_pct, v[10] AS max_drawdown_pct, v[11] AS aum_crore,
    v[12] AS expense_ratio_pct, if(v[13] = floor(v[13]), try_cast(v[13] AS INTEGER), NULL) AS morningstar_rating,
    risk_grade
FROM figures
