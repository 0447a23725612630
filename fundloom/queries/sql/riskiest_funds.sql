SELECT row_number() OVER (ORDER BY var_95_pct, amfi_code)::INTEGER AS rank, amfi_code, scheme_name, fund_house,
    risk_grade, var_95_pct, cvar_95_pct, returns_std_daily_pct, sharpe_ratio
FROM var_cvar_report
QUALIFY rank <= 5
