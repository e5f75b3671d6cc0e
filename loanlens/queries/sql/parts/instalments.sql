-- Instalments with their amounts rounded to cents.
SELECT loan_id, schedule_id, expected_payment_date AS day,
       round(expected_payment_amount, 2)::DECIMAL(18, 2) AS amount
FROM payment_schedules
