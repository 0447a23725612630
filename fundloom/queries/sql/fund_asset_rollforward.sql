WITH flows AS (
    SELECT amfi_code, last_day(transaction_date) AS day, sum(greatest(paid_in, 0)) AS purchases,
        sum(greatest(-paid_in, 0)) AS redemptions, sum(paid_in / nav) AS units
    FROM priced_transactions WHERE nav IS NOT NULL GROUP BY ALL
), ending AS (
    SELECT greatest((SELECT max(day) FROM flows), (SELECT max(date) FROM clean_nav)) AS last
), months AS (
    SELECT amfi_code,
        last_day(unnest(generate_series(date_trunc('month', min(day)), (SELECT last FROM ending), INTERVAL 1 MONTH))) AS day
    FROM flows GROUP BY amfi_code
), closed AS (
    SELECT m.amfi_code, m.day, coalesce(purchases, 0) AS purchases_inr, coalesce(redemptions, 0) AS redemptions_inr,
        sum(units) OVER (PARTITION BY m.amfi_code ORDER BY m.day) AS closing_units, nav
    FROM months m LEFT JOIN flows USING (amfi_code, day)
    ASOF JOIN clean_nav p ON m.amfi_code = p.amfi_code AND m.day >= p.date
)
SELECT amfi_code, strftime(day, '%Y-%m') AS month,
    lag(closing_units * nav, 1, 0) OVER (PARTITION BY amfi_code ORDER BY day) AS opening_value_inr,
    purchases_inr, redemptions_inr,
    round(closing_units * nav - opening_value_inr - purchases_inr + redemptions_inr, 2) AS market_gain_inr,
    closing_units, nav AS closing_nav, closing_units * nav AS closing_value_inr
FROM closed
