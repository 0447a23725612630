WITH latest AS (SELECT amfi_code, arg_max(nav, date) AS latest_nav FROM clean_nav GROUP BY ALL)
SELECT investor_id, amfi_code, count(nav) AS priced_count, count(*) - count(nav) AS unpriced_count,
    coalesce(sum(paid_in) FILTER (nav > 0 AND paid_in > 0), 0) AS invested_inr,
    coalesce(sum(-paid_in) FILTER (nav > 0 AND paid_in < 0), 0) AS redeemed_inr,
    sum(paid_in / nav) AS units, sum(paid_in / nav) * latest_nav AS market_value_inr
FROM priced_transactions JOIN latest USING (amfi_code)
GROUP BY investor_id, amfi_code, latest_nav
HAVING count(nav) > 0
