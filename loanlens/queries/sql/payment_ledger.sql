-- uses: receipts
SELECT loan_id, payment_id, day AS date_paid, amount AS amount_paid,
       count(*) OVER (PARTITION BY loan_id) + 1 - number AS row_num,
       number AS payment_num,
       sum(amount) OVER (PARTITION BY loan_id ORDER BY day NULLS FIRST) AS running_total_paid
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY loan_id ORDER BY day NULLS FIRST, payment_id NULLS FIRST, amount NULLS FIRST
    ) AS number
    FROM receipts
)
