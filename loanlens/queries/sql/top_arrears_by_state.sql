-- uses: loan_master, arrears_aging
SELECT state,
       row_number() OVER (
           PARTITION BY state ORDER BY arrears_amount DESC, days_overdue DESC, loan_id
       ) AS rank_in_state,
       loan_id, borrower_id, arrears_amount, days_overdue,
       arrears_amount::DOUBLE / (sum(arrears_amount) OVER (PARTITION BY state))::DOUBLE
           AS share_of_state
FROM loan_master
JOIN arrears_aging USING (loan_id)
WHERE arrears_amount > 0
QUALIFY rank_in_state <= 20
