-- uses: check_foreign_keys
WITH listed AS (
    SELECT true AS is_borrower, borrower_id AS id FROM borrowers
    UNION
    SELECT false, loan_id FROM loans
)
SELECT child_table, missing_key, orphan_rows, orphan_amount, count(id) AS candidates,
       if(count(id) = 1, min(id), NULL) AS suggested_key
FROM check_foreign_keys
LEFT JOIN listed
    ON is_borrower = (child_table = 'loans')
    AND lower(trim(id, ' ')) = lower(trim(missing_key, ' '))
GROUP BY child_table, missing_key, orphan_rows, orphan_amount
