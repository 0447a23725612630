WITH months AS (
    SELECT amfi_code, min(date) AS opened, max(date) AS closed,
        arg_min(nav, date) AS opening, arg_max(nav, date) AS closing
    FROM clean_nav
    GROUP BY amfi_code, date_trunc('month', date)
)
SELECT amfi_code, min(opened) AS first_date, max(closed) AS valuation_date, count(*) AS instalments,
    1000 * count(*)::DOUBLE AS invested_inr, sum(1000 / opening) AS units,
    units * arg_max(closing, closed) AS value_inr, (value_inr / invested_inr - 1) * 100 AS sip_gain_pct,
    (arg_max(closing, closed) / arg_min(opening, opened) - 1) * 100 AS lumpsum_gain_pct
FROM months
GROUP BY amfi_code
