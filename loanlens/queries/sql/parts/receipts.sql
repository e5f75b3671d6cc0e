-- Payments with their amounts rounded to cents.
SELECT loan_id, payment_id, date_paid AS day, round(amount_paid, 2)::DECIMAL(18, 2) AS amount
FROM loan_payments
