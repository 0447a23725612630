WITH netted AS (
    SELECT investor_id, strftime(transaction_date, '%Y-%m') AS month, sub_category,
        round(sum(if(transaction_type = 'Redemption', -amount_inr, amount_inr)), 2) AS net
    FROM clean_transactions JOIN fund_master USING (amfi_code)
    WHERE investor_id IS NOT NULL AND sub_category IS NOT NULL
    GROUP BY ALL
), gained AS (
    SELECT * FROM netted WHERE net > 0
    QUALIFY row_number() OVER (PARTITION BY investor_id, month ORDER BY net DESC, sub_category) = 1
), lost AS (
    SELECT *, net / sum(net) OVER (PARTITION BY investor_id, month) AS part FROM netted WHERE net < 0
)
SELECT month, lost.sub_category AS from_sub_category, gained.sub_category AS to_sub_category,
    count(*) AS investor_count, sum(least(-lost.net, part * gained.net)) AS switched_inr
FROM lost JOIN gained USING (investor_id, month)
GROUP BY ALL
