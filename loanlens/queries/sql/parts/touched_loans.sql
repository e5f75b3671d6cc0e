-- The loans of the feed's current versions, and those of the stored payments that they replace.
-- uses: stream_payment_upsert
SELECT loan_id FROM stream_payment_upsert
UNION
SELECT loan_id FROM loan_payments SEMI JOIN stream_payment_upsert USING (payment_id)
