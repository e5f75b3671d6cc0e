-- uses: chosen_loans, monthly_positions
WITH defaults AS (
    SELECT loan_id, min(months_on_book) AS default_age
    FROM monthly_positions
    WHERE aging_bucket = 'over_90'
    GROUP BY loan_id
),
curves AS (
    SELECT date_trunc('month', date_of_release)::DATE AS vintage, months_on_book,
           count(*) AS loan_count, coalesce(sum(loan_amount), 0) AS principal,
           sum(total_paid) AS total_paid, sum(arrears_amount) AS total_arrears,
           count(*) FILTER (default_age <= months_on_book) AS defaulted_loans
    FROM monthly_positions
    JOIN chosen_loans USING (loan_id)
    LEFT JOIN defaults USING (loan_id)
    GROUP BY ALL
)
SELECT *, defaulted_loans / loan_count AS default_rate,
       if(principal > 0, total_paid::DOUBLE / principal::DOUBLE, NULL) AS payback_ratio
FROM curves
