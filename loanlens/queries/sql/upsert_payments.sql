-- uses: stream_payment_upsert
SELECT loan_id, payment_id, date_paid, amount_paid, 'kept' AS change_kind, NULL::BIGINT AS feed_id
FROM loan_payments
ANTI JOIN stream_payment_upsert USING (payment_id)
UNION ALL
SELECT loan_id, payment_id, date_paid, amount_paid::DECIMAL(18, 4),
       if(payment_id IN (SELECT payment_id FROM loan_payments), 'updated', 'inserted'), feed_id
FROM stream_payment_upsert
