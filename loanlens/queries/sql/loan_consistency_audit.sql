-- uses: chosen_loans, instalments, receipts
WITH offences AS (
    SELECT loan_id, 'maturity_before_release' AS finding
    FROM chosen_loans
    WHERE maturity_date < date_of_release
    UNION ALL
    SELECT loan_id, 'no_schedule' FROM chosen_loans ANTI JOIN instalments USING (loan_id)
    UNION ALL
    SELECT loan_id, 'schedule_below_principal'
    FROM chosen_loans JOIN instalments USING (loan_id)
    GROUP BY loan_id, loan_amount
    HAVING sum(amount) < loan_amount
    UNION ALL
    SELECT loan_id, 'due_outside_term'
    FROM chosen_loans JOIN instalments USING (loan_id)
    WHERE day < date_of_release OR day > maturity_date
    UNION ALL
    SELECT loan_id, 'paid_before_release'
    FROM chosen_loans JOIN receipts USING (loan_id)
    WHERE day < date_of_release
    UNION ALL
    SELECT loan_id, 'future_payment'
    FROM chosen_loans JOIN receipts USING (loan_id)
    WHERE day > DATE '2022-06-15'
)
SELECT loan_id, finding, count(*) AS offending_rows
FROM offences
GROUP BY ALL
