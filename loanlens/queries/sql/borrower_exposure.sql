-- uses: loan_master, arrears_aging
WITH everyone AS (SELECT borrower_id FROM borrowers UNION SELECT borrower_id FROM loan_master)
SELECT borrower_id,
       EXISTS (FROM borrowers AS b WHERE b.borrower_id = everyone.borrower_id) AS is_listed,
       count(loan_id) AS loan_count, count(*) FILTER (a.outstanding > 0) AS open_loans,
       coalesce(sum(loan_amount), 0) AS principal, coalesce(sum(total_paid), 0) AS total_paid,
       coalesce(sum(a.outstanding), 0) AS outstanding,
       coalesce(sum(a.arrears_amount), 0) AS arrears_amount,
       coalesce(max(days_overdue), 0) AS max_days_overdue,
       first(loan_id ORDER BY days_overdue DESC, a.arrears_amount DESC, loan_id)
           FILTER (days_overdue > 0) AS worst_loan_id
FROM everyone
LEFT JOIN loan_master USING (borrower_id)
LEFT JOIN arrears_aging AS a USING (loan_id)
WHERE borrower_id <> ''
GROUP BY borrower_id
