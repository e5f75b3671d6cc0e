-- uses: days_past_due, loan_totals, loan_amount_at_risk, loan_par_days
SELECT loan_id, borrower_id, borrower_credit_score, date_of_release, term, loan_amount,
       down_payment, state, city, zip_code,
       coalesce(TRY_CAST(payment_frequency::VARCHAR AS DECIMAL(18, 2))::DOUBLE, payment_frequency)
           AS payment_frequency,
       maturity_date, last_due_date, last_repayment_date, current_days_past_due,
       total_amount_expected, total_amount_paid, amount_at_risk, par_days
FROM loans
LEFT JOIN borrowers USING (borrower_id)
LEFT JOIN days_past_due USING (loan_id)
LEFT JOIN loan_totals USING (loan_id)
LEFT JOIN loan_amount_at_risk USING (loan_id)
LEFT JOIN loan_par_days USING (loan_id)
