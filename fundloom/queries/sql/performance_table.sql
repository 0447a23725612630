SELECT amfi_code, cagr_1yr * 100 AS cagr_1yr_pct, cagr_3yr * 100 AS cagr_3yr_pct, cagr_5yr * 100 AS cagr_5yr_pct,
    sharpe_ratio, sortino_ratio, alpha_ann, beta, max_drawdown_pct, drawdown_peak_date, drawdown_trough_date
FROM cagr JOIN sharpe_sortino USING (amfi_code) JOIN alpha_beta USING (amfi_code) JOIN max_drawdown USING (amfi_code)
