-- uses: usable_quotes
SELECT *, lag(rate_timestamp) OVER in_time AS previous_timestamp,
       lag(rate) OVER in_time AS previous_rate, rate / previous_rate AS ratio
FROM usable_quotes
WINDOW in_time AS (PARTITION BY currency_to ORDER BY rate_timestamp)
QUALIFY ratio > 1.02 OR ratio < 0.98
