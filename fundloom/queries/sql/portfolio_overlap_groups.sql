WITH RECURSIVE shares AS (
    SELECT amfi_code, stock_symbol, sum(weight_pct) / sum(sum(weight_pct)) OVER (PARTITION BY amfi_code) AS part
    FROM latest_snapshot
    WHERE amfi_code IS NOT NULL AND stock_symbol IS NOT NULL AND isfinite(weight_pct) AND weight_pct > 0
    GROUP BY amfi_code, stock_symbol
), links AS (
    SELECT a.amfi_code, b.amfi_code AS other
    FROM shares a JOIN shares b USING (stock_symbol)
    GROUP BY a.amfi_code, b.amfi_code
    HAVING round(sum(least(a.part, b.part)), 9) >= 0.6
), reached(amfi_code, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.amfi_code, l.other FROM reached r JOIN links l ON l.amfi_code = r.other
)
SELECT amfi_code, min(other) AS group_code, count(*) AS group_size,
    (SELECT count(*) - 1 FROM links l WHERE l.amfi_code = r.amfi_code) AS linked_funds
FROM reached r
GROUP BY amfi_code
