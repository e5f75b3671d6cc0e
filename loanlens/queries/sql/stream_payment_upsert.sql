-- uses: validate_payment_feed
SELECT payment_id, feed_id, received_at, loan_id, date_paid, amount_paid,
       count(*) OVER (PARTITION BY payment_id) AS deliveries,
       min(received_at) OVER (PARTITION BY payment_id) AS first_received_at
FROM validate_payment_feed
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC, feed_id DESC) = 1
