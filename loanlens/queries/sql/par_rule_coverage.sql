-- uses: ruled_pairs
SELECT date_trunc('month', scheduled_date)::DATE AS due_month,
       CASE WHEN payment_num IS NULL THEN 'unmatched'
            WHEN rule IS NOT NULL THEN 'rule_' || rule
            WHEN shortfall > 0 THEN 'short'
            WHEN delay < 0 THEN 'early'
            ELSE 'other'
       END AS outcome,
       count(*) AS instalments, count(DISTINCT loan_id) AS loan_count,
       sum([delay, 0, delay, 0][rule])::BIGINT AS par_days
FROM ruled_pairs
GROUP BY ALL
