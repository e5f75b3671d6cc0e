-- uses: loan_report
SELECT coalesce(nullif(lower(trim(state, ' ')), ''), 'unknown') AS folder_state,
       count(*) AS report_rows,
       count(DISTINCT loan_id) AS distinct_loans,
       sum(loan_amount) AS total_loan_amount,
       sum(amount_at_risk) AS total_amount_at_risk,
       count(*) - count(amount_at_risk) AS rows_without_risk,
       sum(length(concat(city, zip_code, borrower_credit_score)))::BIGINT AS text_characters
FROM loan_report
GROUP BY ALL
