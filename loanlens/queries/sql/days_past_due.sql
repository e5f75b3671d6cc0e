-- uses: instalments, receipts
SELECT *,
       if(last_repayment_date < last_due_date, DATE '2022-06-15' - last_due_date + 0.5, 0)::DOUBLE
           AS current_days_past_due
FROM (
    SELECT loan_id, max(day) AS last_due_date,
           (SELECT max(day) FROM receipts AS r WHERE r.loan_id = i.loan_id) AS last_repayment_date
    FROM instalments AS i
    GROUP BY loan_id
)
