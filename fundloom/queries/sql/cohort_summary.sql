WITH payments AS (
    SELECT * FROM assign_cohorts WHERE transaction_type = 'Lumpsum'
), favourites AS (
    SELECT cohort_year, amfi_code AS favourite
    FROM payments
    WHERE amfi_code IS NOT NULL
    GROUP BY cohort_year, amfi_code
    QUALIFY row_number() OVER (PARTITION BY cohort_year ORDER BY count(*) DESC, amfi_code) = 1
)
SELECT cohort_year, count(DISTINCT investor_id) AS unique_investors,
    round_even(round(avg(amount_inr) * 1e2, 6), 0) / 1e2 AS avg_investment_amount,
    round_even(round(sum(amount_inr) * 1e2, 6), 0) / 1e2 AS total_invested_inr,
    count(*) AS investment_transaction_count, coalesce(favourite, 'N/A') AS top_fund_amfi,
    coalesce(scheme_name, 'N/A') AS top_fund_name
FROM payments LEFT JOIN favourites USING (cohort_year) LEFT JOIN fund_master m ON m.amfi_code = favourite
GROUP BY cohort_year, favourite, scheme_name
