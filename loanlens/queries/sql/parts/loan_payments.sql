-- The merged payments. Statements that are listed after this one see them as the stored table.
-- uses: upsert_payments
SELECT loan_id, payment_id, date_paid, amount_paid
FROM upsert_payments
