-- uses: arrears_timeline
WITH calendar AS (
    SELECT unnest(range(min(from_date), DATE '2022-06-15', INTERVAL 1 DAY))::DATE AS book_date
    FROM arrears_timeline
),
owing AS (
    SELECT loan_id, arrears_amount, unnest(range(from_date, to_date, INTERVAL 1 DAY))::DATE AS day
    FROM arrears_timeline
    WHERE arrears_amount > 0
),
loan_days AS (
    SELECT day, arrears_amount, owed_before
    FROM owing
    FULL JOIN (SELECT loan_id, day + 1 AS day, arrears_amount AS owed_before FROM owing)
        USING (loan_id, day)
)
SELECT book_date, coalesce(sum(arrears_amount), 0) AS total_arrears,
       count(arrears_amount) AS loans_in_arrears,
       count(arrears_amount) FILTER (owed_before IS NULL) AS loans_entered,
       count(owed_before) FILTER (arrears_amount IS NULL) AS loans_cured
FROM calendar
LEFT JOIN loan_days ON day = book_date
GROUP BY book_date
