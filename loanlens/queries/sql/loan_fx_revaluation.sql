-- uses: chosen_loans, arrears_aging, fx_rate_calendar, payments_in_usd
WITH naira AS (FROM fx_rate_calendar WHERE currency_to = 'NGN'),
paid AS (
    SELECT loan_id, sum(amount_usd) AS dollars, bool_or(age_days IS NULL) AS lacks_a_rate
    FROM payments_in_usd
    WHERE date_paid < DATE '2022-06-15'
    GROUP BY loan_id
)
SELECT loan_id, total_paid, outstanding, usd_to_currency_rate AS release_rate,
       loan_amount::DOUBLE / release_rate AS principal_usd,
       total_paid::DOUBLE / release_rate AS paid_usd_at_release,
       if(lacks_a_rate, NULL, coalesce(dollars, 0)) AS paid_usd,
       outstanding::DOUBLE / release_rate AS outstanding_usd_at_release,
       outstanding::DOUBLE
           / (SELECT usd_to_currency_rate FROM naira WHERE rate_date = DATE '2022-06-15')
           AS outstanding_usd
FROM chosen_loans
JOIN arrears_aging USING (loan_id)
LEFT JOIN paid USING (loan_id)
LEFT JOIN naira ON rate_date = date_of_release
