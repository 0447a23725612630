WITH lists AS (
    SELECT seq, amfi_code, json_extract(payload, '$.data[*]') AS items FROM accepted_payloads
), elements AS (
    SELECT seq, amfi_code, unnest(range(len(items))) AS position, unnest(items) AS item FROM lists
), texts AS (
    SELECT seq, position, amfi_code, item ->> '$.date' AS date, item ->> '$.nav' AS nav FROM elements
)
SELECT seq, position::INTEGER AS position, amfi_code,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
         WHEN regexp_full_match(date, '\d\d-\d\d-\d{4}') THEN try_strptime(date, '%d-%m-%Y')
    END::DATE AS date,
    CASE WHEN regexp_full_match(replace(nav, ',', ''), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(replace(nav, ',', '') AS DOUBLE))
         THEN try_cast(replace(nav, ',', '') AS DOUBLE) END AS nav
FROM texts
