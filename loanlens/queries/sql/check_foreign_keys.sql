-- uses: instalments, receipts
WITH orphans AS (
    SELECT 'loans' AS child_table, borrower_id AS missing_key, loan_amount AS amount
    FROM loans ANTI JOIN borrowers USING (borrower_id)
    UNION ALL
    SELECT 'payment_schedules', loan_id, amount FROM instalments ANTI JOIN loans USING (loan_id)
    UNION ALL
    SELECT 'loan_payments', loan_id, amount FROM receipts ANTI JOIN loans USING (loan_id)
)
SELECT child_table, missing_key, count(*) AS orphan_rows, sum(amount) AS orphan_amount
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
