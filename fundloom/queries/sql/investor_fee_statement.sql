WITH ending AS (
    SELECT greatest((SELECT max(date) FROM clean_nav), max(transaction_date)) AS last FROM priced_transactions
), balances AS (
    SELECT investor_id, amfi_code, transaction_date AS first, sum(sum(paid_in / nav)) OVER history AS balance,
        coalesce(lead(transaction_date) OVER history, (SELECT last + 1 FROM ending)) AS until
    FROM priced_transactions
    GROUP BY investor_id, amfi_code, transaction_date
    WINDOW history AS (PARTITION BY investor_id, amfi_code ORDER BY transaction_date)
), held AS (
    SELECT investor_id, amfi_code, balance, first + unnest(range(until - first))::INTEGER AS day
    FROM balances WHERE balance > 1e-6
), in_force AS (
    SELECT amfi_code, nav, date + unnest(range(coalesce(until, (SELECT last + 1 FROM ending)) - date))::INTEGER AS day
    FROM (SELECT *, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS until FROM clean_nav)
), years AS (
    SELECT investor_id, amfi_code, year(day)::INTEGER AS year, count(*) AS days, sum(balance * nav) AS value
    FROM held JOIN in_force USING (amfi_code, day)
    GROUP BY ALL
)
SELECT investor_id, amfi_code, year, days::INTEGER AS days_held, value / days AS avg_value_inr,
    if(isfinite(expense_ratio_pct), value * expense_ratio_pct / 100 / 365, NULL) AS fee_inr
FROM years LEFT JOIN fund_master USING (amfi_code)
