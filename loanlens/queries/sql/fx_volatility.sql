-- uses: fx_daily_bars
WITH ratios AS (
    SELECT currency_to, rate_date, median_rate,
           median_rate / lag(median_rate) OVER (PARTITION BY currency_to ORDER BY rate_date)
               AS day_ratio
    FROM fx_daily_bars
)
SELECT currency_to, r.rate_date, r.median_rate, r.day_ratio,
       count(past.day_ratio) FILTER (past.rate_date > r.rate_date - 30) AS return_count,
       sqrt(365) * stddev_samp(ln(past.day_ratio)) FILTER (past.rate_date > r.rate_date - 30)
           AS volatility,
       r.median_rate / min(past.median_rate) AS weakening_ratio
FROM ratios AS r
JOIN ratios AS past USING (currency_to)
WHERE past.rate_date <= r.rate_date
GROUP BY currency_to, r.rate_date, r.median_rate, r.day_ratio
