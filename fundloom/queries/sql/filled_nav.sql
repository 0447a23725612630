-- Price rows with a fund and a date, filled forward and numbered within their day.
SELECT seq, amfi_code, date,
    last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date, seq) AS nav,
    row_number() OVER (PARTITION BY amfi_code, date ORDER BY seq) AS delivery
FROM parsed_nav
WHERE amfi_code IS NOT NULL AND date IS NOT NULL
