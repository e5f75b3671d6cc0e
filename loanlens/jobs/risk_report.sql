-- The loan risk report in Spark SQL: one row per loan and matching borrower, as of :as_of.
--
-- The n-th instalment is paired with the n-th payment. Rows are never numbered one by one, which
-- would send a very large loan to one task. They are summed per day, and each day stands for a
-- span of row numbers. Only the first pair in which a due day meets a payment day can be late.
WITH entries AS (
    SELECT loan_id, false AS is_payment, expected_payment_date AS day,
           round(expected_payment_amount, 2) AS amount
    FROM payment_schedules
    UNION ALL
    SELECT loan_id, true, date_paid, round(amount_paid, 2)
    FROM loan_payments
),

days AS (
    SELECT /*+ REPARTITION(loan_id) */
           loan_id, is_payment, day, count(*) AS day_rows, sum(amount) AS amount
    FROM entries
    WHERE loan_id IS NOT NULL
    GROUP BY loan_id, is_payment, day
),

spans AS (
    SELECT loan_id, is_payment, day, amount,
           sum(day_rows) OVER so_far AS last_num,
           named_struct(
               'rows_before', (sum(day_rows) OVER so_far) - day_rows,
               'day', day,
               'day_before', lag(day) OVER (PARTITION BY loan_id, is_payment ORDER BY day),
               'total', CAST(sum(amount) OVER so_far AS DECIMAL(28, 2))
           ) AS span
    FROM days
    WINDOW so_far AS (PARTITION BY loan_id, is_payment ORDER BY day ROWS UNBOUNDED PRECEDING)
),

-- The run of pairs that ends with each span, and the due day and payment day that cover it.
runs AS (
    SELECT loan_id, is_payment, day, amount, last_num,
           lead(last_num, 1, 0) OVER (PARTITION BY loan_id ORDER BY last_num DESC) AS rows_before,
           last(IF(is_payment, NULL, span)) IGNORE NULLS OVER from_the_end AS due,
           last(IF(is_payment, span, NULL)) IGNORE NULLS OVER from_the_end AS paid
    FROM spans
    WINDOW from_the_end AS (PARTITION BY loan_id ORDER BY last_num DESC ROWS UNBOUNDED PRECEDING)
),

first_pairs AS (
    SELECT loan_id, is_payment, day, last_num,
           IF(day < :today, amount, NULL) AS past_amount,
           due.day < :today AND rows_before < last_num AS is_due,
           datediff(paid.day, due.day) AS delay,
           due.total - paid.total AS shortfall,
           rows_before = paid.rows_before AS opens_payment_day,
           (rows_before = due.rows_before AND due.day_before IS NULL)
               OR (rows_before = paid.rows_before AND paid.day_before IS NULL) AS opens_loan
    FROM runs
),

figures AS (
    SELECT loan_id,
           bool_or(is_due) AS has_due,
           max(day) FILTER (WHERE NOT is_payment) AS last_due_date,
           max(day) FILTER (WHERE is_payment) AS last_repayment_date,
           sum(past_amount) FILTER (WHERE NOT is_payment) AS expected,
           sum(past_amount) FILTER (WHERE is_payment) AS paid,
           max_by(shortfall, last_num) FILTER (WHERE is_due) AS shortfall,
           -- A loan's first payment counts early or late. After it, only late payments in full
           -- count, and not those that belong to a lump sum.
           sum(delay) FILTER (
               WHERE is_due AND (opens_loan OR (opens_payment_day AND delay > 0 AND shortfall <= 0))
           ) AS par_days
    FROM first_pairs
    GROUP BY loan_id
    HAVING bool_or(NOT is_payment)
),

-- Every loan finds a row here. That makes the join an inner one, which can split either side.
borrowers_or_blanks AS (
    SELECT * FROM borrowers WHERE borrower_id IS NOT NULL
    UNION ALL
    SELECT borrower_id, NULL, NULL, NULL, NULL
    FROM (
        SELECT borrower_id, false AS is_listed FROM loans
        UNION ALL
        SELECT borrower_id, true FROM borrowers WHERE borrower_id IS NOT NULL
    )
    GROUP BY borrower_id
    HAVING NOT bool_or(is_listed)
)

SELECT l.loan_id, l.borrower_id, b.borrower_credit_score, l.date_of_release, l.term,
       l.loan_amount, l.down_payment, b.state, b.city, b.zip_code,
       round(l.payment_frequency, 2) AS payment_frequency, l.maturity_date,
       f.last_due_date, f.last_repayment_date,
       CASE WHEN f.last_repayment_date < f.last_due_date
            THEN (unix_micros(:as_of) - unix_date(f.last_due_date) * 86400000000) / 86400e6
            WHEN f.loan_id IS NOT NULL THEN 0
       END AS current_days_past_due,
       CAST(f.expected AS DECIMAL(28, 2)) AS total_amount_expected,
       CAST(IF(f.has_due, f.paid, NULL) AS DECIMAL(28, 2)) AS total_amount_paid,
       CAST(f.shortfall AS DECIMAL(28, 2)) AS amount_at_risk,
       f.par_days
FROM loans AS l
-- Restating the key gives the figures a shuffle of their own, so a hot key can be split.
LEFT JOIN figures AS f ON l.loan_id = greatest(f.loan_id, f.loan_id)
JOIN borrowers_or_blanks AS b ON l.borrower_id <=> b.borrower_id
