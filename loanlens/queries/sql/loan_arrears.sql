-- uses: chosen_loans, arrears_timeline
SELECT loan_id,
       coalesce(max(t.arrears_amount) FILTER (to_date = DATE '2022-06-15'), 0) AS arrears_amount,
       coalesce(sum(to_date - from_date) FILTER (t.arrears_amount > 0), 0)::BIGINT AS arrears_days
FROM chosen_loans
LEFT JOIN arrears_timeline AS t USING (loan_id)
GROUP BY loan_id
