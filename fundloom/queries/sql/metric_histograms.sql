WITH measured AS (
    SELECT 'daily_return' AS metric, 120 AS bins, daily_return AS value FROM daily_returns
    UNION ALL SELECT 'avg_gap_days', 30, avg_gap_days FROM investment_continuity
    UNION ALL SELECT 'equity_hhi', 20, hhi_index FROM concentration_hhi WHERE category = 'Equity'
), scales AS (
    SELECT metric, bins, min(value) - if(min(value) = max(value), 0.5, 0) AS origin,
        if(min(value) = max(value), 1, max(value) - min(value)) / bins AS width
    FROM measured
    WHERE value IS NOT NULL
    GROUP BY metric, bins
), counts AS (
    SELECT metric, least(bins, 1 + floor((value - origin) / width + 1e-9))::INTEGER AS bin, count(value) AS n
    FROM measured JOIN scales USING (metric, bins)
    GROUP BY ALL
)
SELECT metric, bin, origin + (bin - 1) * width AS lo, origin + bin * width AS hi, coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin FROM scales) LEFT JOIN counts USING (metric, bin)
