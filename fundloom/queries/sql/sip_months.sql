-- The industry's recurring-plan figures for the charted months.
WITH typed AS (
    SELECT CASE WHEN regexp_full_match(month, '\d{4}-\d\d') THEN try_strptime(month, '%Y-%m') END::DATE AS month,
        sip_inflow_crore, active_sip_accounts_crore, new_sip_accounts_lakh, sip_aum_lakh_crore
    FROM monthly_sip_inflows
)
SELECT * FROM typed WHERE year(month) BETWEEN 2022 AND 2025
