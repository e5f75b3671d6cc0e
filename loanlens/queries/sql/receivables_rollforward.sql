-- uses: chosen_loans, instalments, receipts
WITH released AS (
    SELECT loan_id, date_trunc('month', date_of_release)::DATE AS release_month
    FROM chosen_loans
    WHERE date_of_release < DATE '2022-06-15'
),
flows AS (
    SELECT loan_id, kind, amount, greatest(date_trunc('month', day)::DATE, release_month) AS month,
           amount * CASE kind WHEN 'due' THEN 1 WHEN 'recovery' THEN 0 ELSE -1 END AS change
    FROM (
        SELECT loan_id, 'due' AS kind, NULL::DATE AS day, amount FROM instalments AS i
        WHERE i.day IS NOT NULL
        UNION ALL
        SELECT loan_id, 'paid', day, amount FROM receipts WHERE day < DATE '2022-06-15'
        UNION ALL
        SELECT loan_id, entry_type, entry_date, amount FROM loan_losses
        WHERE entry_date < DATE '2022-06-15' AND entry_type IN ('write_off', 'recovery')
    )
    JOIN released USING (loan_id)
),
calendar AS (
    SELECT unnest(generate_series(min(release_month), DATE '2022-06-01', INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM released
),
loan_months AS (
    SELECT month_start, loan_id, sum(change) FILTER (month < month_start) AS opening,
           sum(change) AS closing,
           sum(amount) FILTER (month = month_start AND kind = 'due') AS due,
           sum(amount) FILTER (month = month_start AND kind = 'paid') AS paid,
           sum(amount) FILTER (month = month_start AND kind = 'write_off') AS lost,
           sum(amount) FILTER (month = month_start AND kind = 'recovery') AS regained
    FROM calendar
    LEFT JOIN flows ON month <= month_start
    GROUP BY ALL
)
SELECT month_start, coalesce(sum(opening), 0) AS opening_balance,
       coalesce(sum(due), 0) AS originated, coalesce(sum(paid), 0) AS collected,
       coalesce(sum(lost), 0) AS written_off, coalesce(sum(closing), 0) AS closing_balance,
       coalesce(sum(regained), 0) AS recovered, count(*) FILTER (closing > 0) AS open_loans,
       if(opening_balance > 0, (written_off - recovered)::DOUBLE / opening_balance::DOUBLE, NULL)
           AS net_loss_rate
FROM loan_months
GROUP BY month_start
