WITH keyed AS (
    SELECT 'borrowers' AS table_name, borrower_id AS key_value, to_json(t) AS content
    FROM borrowers AS t
    UNION ALL SELECT 'loans', loan_id, to_json(t) FROM loans AS t
    UNION ALL SELECT 'payment_schedules', schedule_id, to_json(t) FROM payment_schedules AS t
    UNION ALL SELECT 'loan_payments', payment_id, to_json(t) FROM loan_payments AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
