-- uses: ruled_pairs
SELECT * EXCLUDE (delay, shortfall, rule),
       shortfall AS amount_risk,
       [delay, 0, delay, 0][rule] AS par_days,
       row_number() OVER (PARTITION BY loan_id ORDER BY schedule_num DESC) AS final_schedule_num
FROM ruled_pairs
