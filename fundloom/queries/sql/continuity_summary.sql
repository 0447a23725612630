WITH totals AS (
    SELECT count(*) AS tracked_investors, count(*) FILTER (at_risk_flag = 'YES') AS at_risk_investors,
        count(*) FILTER (at_risk_flag = 'NO') AS safe_investors,
        coalesce(avg(if(at_risk_flag = 'YES', 100, 0)), 0) AS at_risk_pct, avg(avg_gap_days) AS mean_gap_days,
        median(avg_gap_days) AS median_gap_days,
        avg(avg_gap_days) FILTER (at_risk_flag = 'YES') AS at_risk_mean_gap_days,
        coalesce(sum(total_investment_amount_inr) FILTER (at_risk_flag = 'YES'), 0) AS at_risk_amount_inr
    FROM investment_continuity
)
SELECT *, CASE WHEN at_risk_pct > 50 THEN 'High' WHEN at_risk_pct > 30 THEN 'Moderate' ELSE 'Low' END AS risk_level
FROM totals
