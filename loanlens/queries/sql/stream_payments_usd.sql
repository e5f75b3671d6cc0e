-- uses: validate_payment_feed, usable_quotes
SELECT feed_id, payment_id, received_at, amount_paid, max(q.rate_timestamp) AS rate_timestamp,
       arg_max(rate, q.rate_timestamp) AS usd_to_currency_rate,
       amount_paid::DOUBLE / usd_to_currency_rate AS amount_usd
FROM validate_payment_feed
LEFT JOIN (FROM usable_quotes WHERE currency_to = 'NGN') AS q
    ON q.rate_timestamp BETWEEN received_at - INTERVAL 24 HOUR AND received_at
WHERE reject_reason IS NULL
GROUP BY feed_id, payment_id, received_at, amount_paid
