-- Every raw price row with its date and price typed.
SELECT seq, amfi_code,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
         WHEN regexp_full_match(date, '\d\d-\d\d-\d{4}') THEN try_strptime(date, '%d-%m-%Y')
    END::DATE AS date,
    CASE WHEN regexp_full_match(replace(nav, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(replace(nav, ',', '') AS DOUBLE))
         THEN try_cast(replace(nav, ',', '') AS DOUBLE) END AS nav
FROM nav_history
