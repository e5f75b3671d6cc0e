-- uses: touched_loans, loan_payments, loan_report
SELECT *, coalesce(loan_id IN (FROM touched_loans), false) AS refreshed
FROM loan_report
