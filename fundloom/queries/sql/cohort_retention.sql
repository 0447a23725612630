WITH activity AS (
    SELECT DISTINCT investor_id, year(transaction_date) AS activity_year,
        year(min(transaction_date) OVER (PARTITION BY investor_id)) AS cohort_year
    FROM clean_transactions WHERE investor_id IS NOT NULL
), cells AS (
    SELECT cohort_year, count(DISTINCT investor_id) AS cohort_size,
        unnest(generate_series(cohort_year, (SELECT max(activity_year) FROM activity))) AS activity_year
    FROM activity GROUP BY cohort_year
)
SELECT cohort_year::INT AS cohort_year, activity_year::INT AS activity_year,
    (activity_year - cohort_year)::INT AS years_since_first, cohort_size, count(investor_id) AS active_investors,
    count(investor_id) / cohort_size * 100 AS retention_pct
FROM cells LEFT JOIN activity USING (cohort_year, activity_year)
GROUP BY cohort_year, activity_year, cohort_size
