-- uses: instalments, receipts
SELECT loan_id, sum(amount) AS total_amount_expected,
       (
           SELECT sum(amount) FROM receipts AS r
           WHERE r.loan_id = i.loan_id AND r.day < DATE '2022-06-15'
       ) AS total_amount_paid
FROM instalments AS i
WHERE day < DATE '2022-06-15'
GROUP BY loan_id
