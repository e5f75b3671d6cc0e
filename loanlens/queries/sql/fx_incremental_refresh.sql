-- uses: fx_snapshot
SELECT DISTINCT * EXCLUDE (response_id),
       make_timestamp(epoch_us(rate_timestamp))::DATE AS rate_date
FROM fx_snapshot
QUALIFY rate_timestamp = max(rate_timestamp) OVER (PARTITION BY rate_date)
