WITH levels AS (
    SELECT concentration_level, count(amfi_code) AS fund_count,
        count(*) FILTER (category = 'Equity') AS equity_fund_count,
        avg(hhi_index) FILTER (category = 'Equity') AS equity_mean_hhi,
        avg(sharpe_ratio) FILTER (category = 'Equity') AS equity_mean_sharpe
    FROM (SELECT unnest(['Low (Diversified)', 'Moderate', 'High (Concentrated)']) AS concentration_level)
    LEFT JOIN concentration_hhi USING (concentration_level)
    GROUP BY ALL
)
SELECT *, (SELECT equity_mean_sharpe FROM levels WHERE concentration_level = 'High (Concentrated)')
        - (SELECT equity_mean_sharpe FROM levels WHERE concentration_level = 'Low (Diversified)')
    AS sharpe_high_minus_low
FROM levels
