WITH starts AS (
    SELECT *, unnest([1, 3]) AS years FROM (SELECT *, max(date) OVER (PARTITION BY amfi_code) AS ended FROM clean_nav)
), dated AS (
    SELECT *, (date + to_years(years))::DATE AS until FROM starts
), windows AS (
    SELECT s.amfi_code, years, if(until <= ended, pow(e.nav / s.nav, 1 / years) - 1, NULL) AS rate,
        until <= ended AND e.nav > s.nav AS gained
    FROM dated s ASOF JOIN clean_nav e ON s.amfi_code = e.amfi_code AND until >= e.date
)
SELECT amfi_code, years, count(rate) AS window_count, avg(rate) AS mean_return, stddev_samp(rate) AS std_return,
    min(rate) AS min_return, quantile_cont(rate, 0.05) AS p05, quantile_cont(rate, 0.25) AS p25,
    quantile_cont(rate, 0.5) AS p50, quantile_cont(rate, 0.75) AS p75, quantile_cont(rate, 0.95) AS p95,
    max(rate) AS max_return, count(*) FILTER (gained) / nullif(count(rate), 0) * 100 AS positive_pct
FROM windows
GROUP BY ALL
