WITH exposures AS (
    SELECT investor_id, coalesce(sector, 'Unknown') AS sector, sum(market_value_inr * weight_pct / 100) AS exposure_inr
    FROM investor_positions JOIN latest_snapshot USING (amfi_code)
    WHERE market_value_inr >= 1 AND isfinite(weight_pct) AND weight_pct > 0
    GROUP BY 1, 2
)
SELECT *, 100 * exposure_inr / sum(exposure_inr) OVER (PARTITION BY investor_id) AS share_pct FROM exposures
