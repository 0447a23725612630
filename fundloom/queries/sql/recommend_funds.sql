WITH admitted(appetite, risk_grade) AS (
    VALUES ('Low', 'Moderate'), ('Low', 'Conservative'), ('Moderate', 'Moderate'), ('High', 'High'),
           ('High', 'Very High')
)
SELECT appetite, row_number() OVER (PARTITION BY appetite ORDER BY sharpe_ratio DESC, amfi_code)::INTEGER AS rank,
    amfi_code, scheme_name, fund_house, category, risk_grade, sharpe_ratio, return_1yr_pct, std_dev_ann_pct,
    expense_ratio_pct, aum_crore
FROM clean_performance JOIN admitted USING (risk_grade)
WHERE sharpe_ratio IS NOT NULL
QUALIFY rank <= 3
