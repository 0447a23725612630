WITH falls AS (
    SELECT *, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS fall FROM clean_nav
), troughs AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY fall, date) = 1
)
SELECT t.amfi_code, t.fall AS max_drawdown, t.fall * 100 AS max_drawdown_pct, max(p.date) AS drawdown_peak_date,
    t.date AS drawdown_trough_date
FROM troughs t JOIN falls p ON p.amfi_code = t.amfi_code AND p.date <= t.date AND p.fall = 0
GROUP BY ALL
