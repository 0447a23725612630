WITH funds AS (
    SELECT 'all' AS scope, top_sector AS sector FROM concentration_hhi
    UNION ALL SELECT 'equity', top_sector FROM concentration_hhi WHERE category = 'Equity'
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, sector)::INTEGER AS rank, sector,
    count(*) AS fund_count
FROM funds
WHERE sector IS NOT NULL
GROUP BY scope, sector
QUALIFY rank <= if(scope = 'all', 10, 1)
