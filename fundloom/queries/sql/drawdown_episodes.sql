WITH highs AS (
    SELECT amfi_code, date AS peak_date, nav AS peak_nav FROM clean_nav
    QUALIFY nav = max(nav) OVER (PARTITION BY amfi_code ORDER BY date)
), spans AS (
    SELECT *, lead(peak_date) OVER (PARTITION BY amfi_code ORDER BY peak_date) AS recovery_date FROM highs
)
SELECT s.amfi_code, peak_date, peak_nav, date AS trough_date, nav AS trough_nav,
    (nav / peak_nav - 1) * 100 AS drawdown_pct, recovery_date, (date - peak_date)::INT AS days_to_trough,
    (recovery_date - date)::INT AS days_to_recover
FROM clean_nav p ASOF JOIN spans s ON p.amfi_code = s.amfi_code AND date >= peak_date
WHERE nav < peak_nav
QUALIFY row_number() OVER (PARTITION BY s.amfi_code, peak_date ORDER BY nav, date) = 1
