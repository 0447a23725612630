WITH sides AS (
    SELECT *, unnest(['most_concentrated', 'most_diversified']) AS side, unnest([-1, 1]) AS direction
    FROM concentration_hhi
    WHERE category = 'Equity' AND hhi_index IS NOT NULL
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY direction * round(hhi_index, 9), amfi_code)::INTEGER AS rank,
    amfi_code, scheme_name, hhi_index, concentration_level, top_sector, holding_count
FROM sides
QUALIFY rank <= 10
