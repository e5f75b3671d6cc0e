-- uses: instalments, receipts
WITH changes AS (
    SELECT loan_id, day, coalesce(sum(amount), 0) AS change
    FROM (
        SELECT loan_id, day, amount FROM instalments
        UNION ALL
        SELECT loan_id, day, -amount FROM receipts
    )
    WHERE loan_id IS NOT NULL AND day < DATE '2022-06-15'
    GROUP BY ALL
)
SELECT loan_id, day AS from_date, lead(day, 1, DATE '2022-06-15') OVER days AS to_date,
       greatest(sum(change) OVER days, 0) AS arrears_amount
FROM changes
WINDOW days AS (PARTITION BY loan_id ORDER BY day)
