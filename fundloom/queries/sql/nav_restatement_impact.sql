WITH corrections AS (
    SELECT investor_id, t.amfi_code, amount_inr,
        (amount_inr / nav - amount_inr / first_nav) * if(transaction_type = 'Redemption', -1, 1) AS units
    FROM clean_transactions t ASOF JOIN dedupe_nav_keep_last p ON t.amfi_code = p.amfi_code AND transaction_date >= date
    WHERE investor_id IS NOT NULL AND restated
), latest AS (
    SELECT amfi_code, arg_max(nav, date) AS nav FROM dedupe_nav_keep_last GROUP BY amfi_code
)
SELECT investor_id, amfi_code, count(*) AS affected_count, sum(amount_inr) AS affected_amount_inr,
    sum(greatest(units, 0)) AS units_owed, sum(greatest(-units, 0)) AS units_excess,
    units_owed * nav AS owed_inr, units_excess * nav AS excess_inr
FROM corrections JOIN latest USING (amfi_code)
GROUP BY investor_id, amfi_code, nav
