-- Each loan's position today, a week ago, and on every first of a month since its release.
-- uses: chosen_loans, instalments, receipts
WITH snapshots AS (
    SELECT loan_id, unnest([DATE '2022-06-08', DATE '2022-06-15']) AS snapshot_date
    FROM chosen_loans
    UNION ALL
    SELECT loan_id,
           unnest(generate_series(
               date_trunc('month', date_of_release) + INTERVAL 1 MONTH,
               TIMESTAMP '2022-06-01',
               INTERVAL 1 MONTH
           ))::DATE
    FROM chosen_loans
),
dues AS (
    SELECT *, coalesce(sum(amount) OVER (PARTITION BY loan_id ORDER BY day), 0) AS cumulative
    FROM instalments
    WHERE day IS NOT NULL
),
paid AS (
    SELECT s.loan_id, snapshot_date, coalesce(sum(r.amount), 0) AS total_paid
    FROM snapshots AS s
    LEFT JOIN receipts AS r ON r.loan_id = s.loan_id AND r.day < snapshot_date
    GROUP BY ALL
),
sums AS (
    SELECT loan_id, snapshot_date, total_paid,
           coalesce(sum(amount) FILTER (day < snapshot_date), 0) AS total_due,
           coalesce(sum(amount), 0) AS total_scheduled,
           min(day) FILTER (day < snapshot_date AND cumulative > total_paid) AS oldest_unpaid
    FROM paid
    LEFT JOIN dues USING (loan_id)
    GROUP BY loan_id, snapshot_date, total_paid
)
SELECT loan_id, snapshot_date, total_due, total_paid,
       greatest(total_due - total_paid, 0) AS arrears_amount,
       greatest(total_scheduled - total_paid, arrears_amount) AS outstanding,
       if(arrears_amount > 0, coalesce(snapshot_date - oldest_unpaid, 0), 0) AS days_overdue,
       CASE WHEN outstanding = 0 THEN 'closed'
            WHEN days_overdue = 0 THEN 'current'
            WHEN days_overdue <= 30 THEN '1_30'
            WHEN days_overdue <= 60 THEN '31_60'
            WHEN days_overdue <= 90 THEN '61_90'
            ELSE 'over_90'
       END AS aging_bucket
FROM sums
