-- uses: chosen_loans
WITH chosen_borrowers AS (
    SELECT *, count(*) OVER (PARTITION BY borrower_id) AS listed_rows,
           if(
               regexp_full_match(borrower_credit_score, ' *-?\d{1,12}(\.\d+)? *'),
               TRY_CAST(borrower_credit_score AS DOUBLE),
               NULL
           ) AS score
    FROM borrowers
    QUALIFY row_number() OVER (
        PARTITION BY borrower_id ORDER BY state, city, zip_code, borrower_credit_score
    ) = 1
)
SELECT loan_id, borrower_id, date_of_release, term, interest_rate, loan_amount, down_payment,
       maturity_date,
       coalesce(nullif(lower(trim(state, ' ')), ''), 'unknown') AS state,
       coalesce(nullif(lower(trim(city, ' ')), ''), 'unknown') AS city,
       if(score BETWEEN 300 AND 850, score, NULL) AS credit_score,
       coalesce((floor(credit_score / 100) * 100)::BIGINT::VARCHAR, 'unknown') AS credit_band,
       loan_rows, coalesce(listed_rows, 0) AS borrower_rows
FROM chosen_loans
LEFT JOIN chosen_borrowers USING (borrower_id)
