WITH lines AS (
    SELECT amfi_code, date, nav, 'scheme_file' AS source, 0 AS priority, seq
    FROM parsed_nav_files
    WHERE date IS NOT NULL
    UNION ALL
    SELECT amfi_code, date, nav, 'main', 1, 0 FROM clean_nav
), winners AS (
    SELECT amfi_code, date,
        last_value(nav IGNORE NULLS) OVER (PARTITION BY amfi_code ORDER BY date, priority, seq) AS nav, source
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY amfi_code, date ORDER BY priority, seq) = 1
)
SELECT * FROM winners WHERE nav > 0
