-- uses: instalments
SELECT loan_id, schedule_id, day AS scheduled_date, amount AS scheduled_amount,
       count(*) OVER (PARTITION BY loan_id) + 1 - number AS row_num,
       number AS schedule_num,
       sum(amount) OVER (PARTITION BY loan_id ORDER BY day NULLS FIRST) AS running_total_expected
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY loan_id ORDER BY day NULLS FIRST, schedule_id NULLS FIRST, amount NULLS FIRST
    ) AS number
    FROM instalments
)
