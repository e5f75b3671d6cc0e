-- The intervals of one episode have the same number of debt-free intervals before them.
-- uses: arrears_timeline
WITH intervals AS (
    SELECT *, count(*) FILTER (arrears_amount = 0) OVER (PARTITION BY loan_id ORDER BY from_date)
        AS debt_free_before
    FROM arrears_timeline
)
SELECT loan_id,
       row_number() OVER (PARTITION BY loan_id ORDER BY debt_free_before) AS episode_num,
       min(from_date) AS start_date, max(to_date) AS end_date,
       end_date - start_date AS episode_days,
       max(arrears_amount) AS peak_amount,
       first(from_date ORDER BY arrears_amount DESC, from_date) AS peak_date,
       end_date = DATE '2022-06-15' AS is_open
FROM intervals
WHERE arrears_amount > 0
GROUP BY loan_id, debt_free_before
