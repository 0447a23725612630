SELECT amfi_code, date, arg_max(p.nav, seq) AS nav, arg_min(p.nav, seq) AS first_nav, count(*) AS versions,
    arg_max(p.nav, seq) <> arg_min(p.nav, seq) AS restated
FROM parsed_nav p
WHERE amfi_code IS NOT NULL AND date IS NOT NULL AND p.nav > 0
GROUP BY amfi_code, date
