-- The greatest finite, positive rate of each currency and instant.
-- uses: fx_snapshot
SELECT currency_to, rate_timestamp, max(usd_to_currency_rate) AS rate
FROM fx_snapshot
WHERE isfinite(usd_to_currency_rate) AND usd_to_currency_rate > 0
GROUP BY ALL
