-- uses: positions
WITH ranked AS (
    SELECT *, list_position(
        ['closed', 'current', '1_30', '31_60', '61_90', 'over_90'], aging_bucket
    ) AS severity
    FROM positions
)
SELECT loan_id, old.aging_bucket AS bucket_before, new.aging_bucket AS bucket_now,
       old.arrears_amount AS arrears_before, new.arrears_amount AS arrears_now,
       new.total_paid - old.total_paid AS paid_between,
       if(new.severity > old.severity, 'worse', 'better') AS movement
FROM ranked AS old
JOIN ranked AS new USING (loan_id)
WHERE old.snapshot_date = DATE '2022-06-08' AND new.snapshot_date = DATE '2022-06-15'
  AND old.severity <> new.severity
