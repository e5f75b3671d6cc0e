-- uses: instalment_risk
SELECT loan_id, arg_max_null(amount_risk, schedule_num) AS amount_at_risk
FROM instalment_risk
GROUP BY loan_id
