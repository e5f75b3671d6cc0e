-- uses: validate_payment_feed
WITH records AS (
    SELECT *, reject_reason IS NULL AS is_accepted,
           make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM validate_payment_feed
)
SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS window_start,
       count(*) AS rows_received, count(reject_reason) AS rows_rejected,
       count(*) FILTER (is_accepted AND date_paid < received_on - 3) AS rows_backdated,
       count(*) FILTER (is_accepted AND date_paid > received_on) AS rows_future,
       coalesce(sum(amount_paid) FILTER (is_accepted), 0) AS amount_received
FROM records
GROUP BY ALL
