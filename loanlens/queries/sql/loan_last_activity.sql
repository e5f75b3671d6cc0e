-- uses: dated_entries
WITH latest AS (
    FROM dated_entries
    WHERE day < DATE '2022-06-15'
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, entry_kind ORDER BY day DESC, entry_id DESC, amount DESC
    ) = 1
),
coming AS (
    FROM dated_entries
    WHERE day >= DATE '2022-06-15' AND entry_kind = 'instalment'
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY day, entry_id NULLS FIRST, amount NULLS FIRST
    ) = 1
)
SELECT loan_id,
       paid.entry_id AS last_payment_id, paid.day AS last_payment_date,
       paid.amount AS last_payment_amount,
       due.entry_id AS last_instalment_id, due.day AS last_instalment_date,
       due.amount AS last_instalment_amount,
       coming.entry_id AS next_instalment_id, coming.day AS next_instalment_date,
       coming.amount AS next_instalment_amount,
       DATE '2022-06-15' - paid.day AS days_since_payment
FROM (SELECT DISTINCT loan_id FROM dated_entries)
LEFT JOIN (FROM latest WHERE entry_kind = 'payment') AS paid USING (loan_id)
LEFT JOIN (FROM latest WHERE entry_kind = 'instalment') AS due USING (loan_id)
LEFT JOIN coming USING (loan_id)
