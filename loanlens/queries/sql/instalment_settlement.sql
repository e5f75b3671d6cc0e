-- uses: instalments, receipts
WITH dues AS (
    SELECT loan_id, day AS due_date, coalesce(sum(amount), 0) AS amount_due,
           sum(coalesce(sum(amount), 0)) OVER (PARTITION BY loan_id ORDER BY day) AS cumulative_due
    FROM instalments
    WHERE loan_id IS NOT NULL AND day < DATE '2022-06-15'
    GROUP BY loan_id, day
),
paid AS (
    SELECT DISTINCT loan_id, day, sum(amount) OVER (PARTITION BY loan_id ORDER BY day) AS cumulative
    FROM receipts
    WHERE day < DATE '2022-06-15'
)
SELECT dues.loan_id, due_date, amount_due, cumulative_due,
       if(cumulative_due > 0, min(paid.day), due_date) AS settled_date,
       greatest(coalesce(settled_date, DATE '2022-06-15') - due_date, 0) AS days_late
FROM dues
LEFT JOIN paid ON paid.loan_id = dues.loan_id AND paid.cumulative >= cumulative_due
GROUP BY dues.loan_id, due_date, amount_due, cumulative_due
