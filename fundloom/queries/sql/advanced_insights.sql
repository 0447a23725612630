SELECT (SELECT amfi_code FROM riskiest_funds WHERE rank = 1) AS riskiest_fund,
    (SELECT mean_var_95_pct FROM var_summary WHERE scope = 'overall') AS mean_var_95_pct,
    (SELECT mean_cvar_95_pct FROM var_summary WHERE scope = 'overall') AS mean_cvar_95_pct,
    (SELECT min(date) FROM rolling_sharpe) AS rolling_first_date,
    (SELECT max(date) FROM rolling_sharpe) AS rolling_last_date,
    (SELECT largest_cohort_year FROM cohort_highlights) AS largest_cohort_year,
    (SELECT most_active_cohort_year FROM cohort_highlights) AS most_active_cohort_year,
    (SELECT at_risk_pct FROM continuity_summary) AS at_risk_pct,
    (SELECT risk_level FROM continuity_summary) AS risk_level,
    (SELECT max(sharpe_high_minus_low) FROM concentration_summary) AS sharpe_high_minus_low,
    (SELECT sector FROM top_sector_frequency WHERE scope = 'equity') AS dominant_equity_sector,
    (SELECT amfi_code FROM recommend_funds WHERE appetite = 'Low' AND rank = 1) AS top_pick_low,
    (SELECT amfi_code FROM recommend_funds WHERE appetite = 'Moderate' AND rank = 1) AS top_pick_moderate,
    (SELECT amfi_code FROM recommend_funds WHERE appetite = 'High' AND rank = 1) AS top_pick_high
