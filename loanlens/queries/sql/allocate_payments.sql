-- Each entry covers a stretch of its loan's money. A payment gives an instalment their overlap.
-- uses: instalments, receipts
WITH dues AS (
    SELECT *, row_number() OVER in_order AS seq, sum(amount) OVER in_order AS high
    FROM instalments
    WHERE loan_id IS NOT NULL AND day IS NOT NULL AND amount > 0
    WINDOW in_order AS (
        PARTITION BY loan_id ORDER BY day, schedule_id NULLS FIRST, amount ROWS UNBOUNDED PRECEDING
    )
),
paid AS (
    SELECT *, row_number() OVER in_order AS seq, sum(amount) OVER in_order AS high
    FROM receipts
    WHERE loan_id IS NOT NULL AND day < DATE '2022-06-15' AND amount > 0
    WINDOW in_order AS (
        PARTITION BY loan_id ORDER BY day, payment_id NULLS FIRST, amount ROWS UNBOUNDED PRECEDING
    )
)
SELECT p.loan_id, p.seq AS payment_seq, d.seq AS instalment_seq, payment_id, schedule_id,
       least(p.high, d.high) - greatest(p.high - p.amount, d.high - d.amount) AS allocated_amount,
       p.day - d.day AS days_late
FROM paid AS p
JOIN dues AS d
    ON d.loan_id = p.loan_id AND d.high > p.high - p.amount AND p.high > d.high - d.amount
UNION ALL
SELECT loan_id, seq, 0, payment_id, NULL, least(amount, high - coalesce(scheduled, 0)), NULL
FROM paid
LEFT JOIN (SELECT loan_id, sum(amount) AS scheduled FROM dues GROUP BY loan_id) USING (loan_id)
WHERE high > coalesce(scheduled, 0)
