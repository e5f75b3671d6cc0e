-- uses: fx_incremental_refresh
WITH stored AS (SELECT *, make_timestamp(epoch_us(rate_timestamp))::DATE AS rate_date FROM rates),
contenders AS (
    FROM fx_incremental_refresh
    UNION
    FROM stored SEMI JOIN fx_incremental_refresh USING (rate_date)
)
FROM stored ANTI JOIN fx_incremental_refresh USING (rate_date)
UNION ALL
FROM contenders QUALIFY rate_timestamp = max(rate_timestamp) OVER (PARTITION BY rate_date)
