-- uses: instalment_risk
SELECT loan_id, sum(par_days)::BIGINT AS par_days
FROM instalment_risk
GROUP BY loan_id
