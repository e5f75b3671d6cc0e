-- uses: validate_payment_feed, upsert_payments, instalments, receipts
WITH entries AS (
    SELECT loan_id, day, amount AS due FROM instalments
    UNION ALL BY NAME
    SELECT loan_id, day, amount AS booked FROM receipts
    UNION ALL BY NAME
    SELECT loan_id, date_paid AS day, round(amount_paid, 2) AS merged FROM upsert_payments
)
SELECT loan_id, coalesce(sum(due), 0) AS total_due, coalesce(sum(booked), 0) AS paid_before,
       coalesce(sum(merged), 0) AS total_paid,
       greatest(total_due - total_paid, 0) AS arrears_amount,
       total_due > paid_before AND arrears_amount = 0 AS cured
FROM (SELECT DISTINCT loan_id FROM validate_payment_feed WHERE reject_reason IS NULL)
LEFT JOIN (FROM entries WHERE day < DATE '2022-06-15') USING (loan_id)
GROUP BY loan_id
