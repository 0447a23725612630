WITH facts AS (
    SELECT fund_house, date, max(aum_crore) FILTER (isfinite(aum_crore)) AS aum_crore
    FROM aum_by_fund_house WHERE fund_house IS NOT NULL AND date IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY fund_house, date) AS aum_id, *,
    aum_crore / nullif(sum(aum_crore) OVER (PARTITION BY date), 0) * 100 AS market_share_pct,
    lag(date) OVER house AS previous_date, (aum_crore / nullif(lag(aum_crore) OVER house, 0) - 1) * 100 AS growth_pct
FROM facts
WINDOW house AS (PARTITION BY fund_house ORDER BY date)
