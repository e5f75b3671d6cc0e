-- uses: instalments, arrears_aging
WITH coming AS (
    SELECT loan_id, aging_bucket, day, amount,
           total_paid - total_due + amount
               - (sum(amount) OVER (PARTITION BY loan_id ORDER BY day ROWS UNBOUNDED PRECEDING))
               AS credit_left
    FROM instalments
    JOIN arrears_aging USING (loan_id)
    WHERE day >= DATE '2022-06-15' AND amount > 0
)
SELECT date_trunc('month', day)::DATE AS due_month, aging_bucket,
       count(DISTINCT loan_id) AS loan_count, count(*) AS instalments,
       sum(amount) AS amount_scheduled,
       sum(least(greatest(credit_left, 0), amount)) AS amount_prepaid,
       amount_scheduled - amount_prepaid AS amount_expected
FROM coming
GROUP BY due_month, aging_bucket
