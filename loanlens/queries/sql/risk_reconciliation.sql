-- uses: loan_arrears, loan_amount_at_risk, loan_par_days
SELECT loan_id, amount_at_risk, arrears_amount, arrears_amount - amount_at_risk AS amount_gap,
       par_days, arrears_days, arrears_days - par_days AS days_gap,
       CASE WHEN amount_at_risk IS NULL THEN if(arrears_amount > 0, 'hidden', 'agrees')
            WHEN greatest(amount_at_risk, 0) < arrears_amount THEN 'understated'
            WHEN greatest(amount_at_risk, 0) > arrears_amount THEN 'overstated'
            ELSE 'agrees'
       END AS verdict
FROM loan_arrears
LEFT JOIN loan_amount_at_risk USING (loan_id)
LEFT JOIN loan_par_days USING (loan_id)
