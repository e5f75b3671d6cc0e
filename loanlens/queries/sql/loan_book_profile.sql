WITH cells AS (
    SELECT 'borrowers' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM borrowers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loans', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payment_schedules', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM payment_schedules)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT table_name, column_name, cell, count(*) AS times FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       sum(if(trim(cell, ' ') = '', times, 0))::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, times)) AS top_count
FROM (SELECT DISTINCT table_name, column_name FROM information_schema.columns)
LEFT JOIN frequencies USING (table_name, column_name)
WHERE table_name IN ('borrowers', 'loans', 'payment_schedules', 'loan_payments')
GROUP BY ALL
