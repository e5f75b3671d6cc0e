WITH entries AS (
    SELECT *, date_trunc('month', entry_date)::DATE AS month
    FROM loan_losses
    WHERE entry_date < DATE '2022-06-15' AND loan_id IS NOT NULL AND amount IS NOT NULL
),
lost AS (
    SELECT loan_id, min(month) AS write_off_month, sum(amount) AS loss
    FROM entries
    WHERE entry_type = 'write_off'
    GROUP BY loan_id
    HAVING loss > 0
),
ages AS (
    SELECT *, unnest(range(date_diff('month', write_off_month, DATE '2022-07-01'))) AS months_after
    FROM lost
),
loan_ages AS (
    SELECT a.loan_id, write_off_month, months_after, loss, sum(amount) AS regained
    FROM ages AS a
    LEFT JOIN (FROM entries WHERE entry_type = 'recovery') AS e
        ON e.loan_id = a.loan_id AND month <= write_off_month + to_months(months_after::INT)
    GROUP BY ALL
)
SELECT write_off_month, months_after, count(*) AS loan_count, sum(loss) AS written_off,
       coalesce(sum(regained), 0) AS recovered,
       recovered::DOUBLE / written_off::DOUBLE AS recovery_rate
FROM loan_ages
GROUP BY write_off_month, months_after
