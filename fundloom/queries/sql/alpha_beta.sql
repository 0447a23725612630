WITH sums AS (
    SELECT f.amfi_code, count(bench_return) AS n_obs, count(DISTINCT bench_return) > 1 AS fitted,
        count(DISTINCT fund_return) = 1 AS flat, regr_slope(fund_return, bench_return) AS slope,
        regr_intercept(fund_return, bench_return) AS intercept, corr(fund_return, bench_return) AS r,
        regr_sxx(fund_return, bench_return) AS sxx, regr_syy(fund_return, bench_return) AS syy
    FROM (SELECT DISTINCT amfi_code FROM clean_nav) f
    LEFT JOIN align_benchmark p ON p.amfi_code = f.amfi_code AND index_name = 'NIFTY100'
    GROUP BY f.amfi_code
), lines AS (
    SELECT *, CASE WHEN NOT fitted THEN NULL WHEN flat THEN 0 ELSE greatest(-1, least(1, r)) END AS r_value FROM sums
), tails AS (
    -- Without correlation, the angle asin(r) has a density proportional to cos ^ (n - 3); integrate it numerically.
    SELECT amfi_code, 1 - sum(pow(cos(angle * step), n_obs - 3) * angle)
                        / sum(pow(cos(pi() / 2 * step), n_obs - 3) * pi() / 2) AS p
    FROM (SELECT amfi_code, n_obs, asin(abs(r_value)) AS angle, (unnest(range(20000)) + 0.5) / 20000 AS step FROM lines)
    WHERE n_obs > 2 AND angle IS NOT NULL
    GROUP BY amfi_code
)
SELECT amfi_code, if(fitted, intercept, NULL) AS alpha_daily, if(fitted, intercept * 252, NULL) AS alpha_ann,
    if(fitted, if(flat, 0, slope), NULL) AS beta, r_value, n_obs, if(p < 0, 0, p) AS p_value,
    if(fitted AND n_obs > 2, sqrt((1 - r_value * r_value) * syy / sxx / (n_obs - 2)), NULL) AS stderr
FROM lines LEFT JOIN tails USING (amfi_code)
