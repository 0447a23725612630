WITH weights AS (
    SELECT amfi_code, seq, sector, if(isfinite(weight_pct), weight_pct, NULL) AS weight FROM latest_snapshot
), shares AS (
    SELECT *, coalesce(weight, 0) / nullif(sum(weight) OVER (PARTITION BY amfi_code), 0) AS part FROM weights
), funds AS (
    SELECT amfi_code, sum(part * part) AS hhi_index, count(*) AS holding_count, max(weight) AS top_sector_weight_pct,
        first(sector ORDER BY weight DESC, seq) FILTER (weight IS NOT NULL) AS top_sector
    FROM shares
    GROUP BY amfi_code
)
SELECT amfi_code, m.scheme_name, m.fund_house, m.category, sub_category, hhi_index,
    CASE WHEN round(hhi_index, 9) < 0.15 THEN 'Low (Diversified)' WHEN round(hhi_index, 9) < 0.25 THEN 'Moderate'
         WHEN hhi_index IS NOT NULL THEN 'High (Concentrated)' END AS concentration_level,
    holding_count, top_sector, top_sector_weight_pct, sharpe_ratio
FROM funds JOIN fund_master m USING (amfi_code) LEFT JOIN clean_performance USING (amfi_code)
