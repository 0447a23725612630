SELECT first(cohort_year ORDER BY total_invested_inr DESC, cohort_year) AS largest_cohort_year,
    max(total_invested_inr) AS largest_total_invested_inr,
    first(cohort_year ORDER BY unique_investors DESC, cohort_year) AS most_active_cohort_year,
    max(unique_investors) AS most_active_investors, avg(total_invested_inr) AS mean_cohort_total_inr,
    count(*) AS cohort_count,
    (SELECT top_fund_name FROM cohort_summary GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS most_common_top_fund
FROM cohort_summary
