-- The first row of each loan id when sorted by all columns, nulls last.
SELECT *, count(*) OVER (PARTITION BY loan_id) AS loan_rows
FROM loans
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_id
    ORDER BY borrower_id, date_of_release, term, interest_rate, loan_amount, down_payment,
             payment_frequency, maturity_date
) = 1
