-- uses: loan_master, instalment_settlement
WITH first_dues AS (
    FROM instalment_settlement
    WHERE cumulative_due > 0
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY due_date) = 1
)
SELECT date_trunc('month', date_of_release)::DATE AS vintage, credit_band, count(*) AS loan_count,
       count(*) FILTER (days_late > 30) AS defaulted_loans,
       coalesce(sum(loan_amount) FILTER (days_late > 30), 0) AS defaulted_principal,
       defaulted_loans / loan_count AS default_rate
FROM loan_master
JOIN first_dues USING (loan_id)
WHERE date_of_release IS NOT NULL AND due_date < DATE '2022-06-15' - 30
GROUP BY vintage, credit_band
