-- uses: instalments, receipts
SELECT loan_id, day AS date_paid, amount AS amount_paid,
       count(DISTINCT payment_id) AS payment_ids, min(payment_id) AS first_payment_id,
       count(*) AS payment_rows,
       amount * (payment_ids - 1) AS suspect_amount,
       (SELECT coalesce(sum(amount), 0) FROM receipts AS r WHERE r.loan_id = p.loan_id)
           > (SELECT coalesce(sum(amount), 0) FROM instalments AS i WHERE i.loan_id = p.loan_id)
           AS loan_overpaid
FROM receipts AS p
WHERE loan_id IS NOT NULL AND day IS NOT NULL AND amount > 0
GROUP BY loan_id, day, amount
HAVING payment_ids >= 2
