-- uses: loan_master, instalments, receipts
WITH months AS (
    SELECT coalesce(state, 'unknown') AS state, date_trunc('month', day)::DATE AS month_start,
           coalesce(sum(due), 0) AS amount_due, coalesce(sum(paid), 0) AS amount_collected,
           sum(if(paid < 0, -paid, 0)) AS amount_reversed
    FROM (
        SELECT loan_id, day, amount AS due FROM instalments
        UNION ALL BY NAME
        SELECT loan_id, day, amount AS paid FROM receipts
    )
    LEFT JOIN loan_master USING (loan_id)
    WHERE day < DATE '2022-06-15'
    GROUP BY ALL
)
SELECT *,
       if(amount_due > 0, amount_collected::DOUBLE / amount_due::DOUBLE, NULL) AS collection_rate,
       sum(amount_due - amount_collected) OVER (PARTITION BY state ORDER BY month_start)
           AS cumulative_shortfall
FROM months
