-- uses: loan_master, days_past_due, loan_amount_at_risk, loan_par_days
SELECT credit_band, coalesce(year(date_of_release), 0) AS release_year, count(*) AS loan_count,
       count(*) FILTER (current_days_past_due > 0) AS loans_past_due,
       count(*) - count(amount_at_risk) AS loans_without_risk,
       sum(greatest(amount_at_risk, 0)) AS total_amount_at_risk,
       avg(par_days) AS mean_par_days, median(par_days) AS median_par_days,
       max(par_days) AS max_par_days
FROM loan_master
LEFT JOIN days_past_due USING (loan_id)
LEFT JOIN loan_amount_at_risk USING (loan_id)
LEFT JOIN loan_par_days USING (loan_id)
GROUP BY ALL
