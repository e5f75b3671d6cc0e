-- uses: monthly_positions
SELECT old.snapshot_date AS from_date, old.aging_bucket AS from_bucket,
       new.aging_bucket AS to_bucket, count(*) AS loan_count, sum(old.outstanding) AS outstanding,
       count(*) / sum(count(*)) OVER (PARTITION BY old.snapshot_date, old.aging_bucket) AS roll_rate
FROM monthly_positions AS old
JOIN monthly_positions AS new
    ON new.loan_id = old.loan_id AND new.months_on_book = old.months_on_book + 1
GROUP BY old.snapshot_date, old.aging_bucket, new.aging_bucket
