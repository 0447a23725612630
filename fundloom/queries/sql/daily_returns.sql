SELECT *, pow(nav / lag(nav) OVER history, 1 / (date - lag(date) OVER history)) - 1 AS daily_return
FROM clean_nav
WINDOW history AS (PARTITION BY amfi_code ORDER BY date)
