-- uses: fx_snapshot
SELECT DISTINCT * EXCLUDE (response_id)
FROM fx_snapshot
QUALIFY rate_timestamp = max(rate_timestamp) OVER ()
