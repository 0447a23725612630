-- The last delivered positive close per compared index and day.
SELECT index_name, date, close_value
FROM benchmark_indices
WHERE index_name IN ('NIFTY50', 'NIFTY100') AND date IS NOT NULL AND isfinite(close_value) AND close_value > 0
QUALIFY row_number() OVER (PARTITION BY index_name, date ORDER BY seq DESC) = 1
