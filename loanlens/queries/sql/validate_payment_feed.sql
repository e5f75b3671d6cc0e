WITH typed AS (
    SELECT *,
           if(
               regexp_full_match(date_paid, ' *\d{1,2}/\d{1,2}/\d{4} *')
                   AND NOT contains(date_paid, '/0000'),
               try_strptime(trim(date_paid), '%m/%d/%Y')::DATE,
               NULL
           ) AS day,
           if(
               regexp_full_match(amount_paid, ' *-?\d{1,12}(\.\d+)? *'),
               TRY_CAST(amount_paid AS DECIMAL(18, 2)),
               NULL
           ) AS amount,
           if(trim(loan_id, ' ') <> '', loan_id, NULL) AS loan,
           if(trim(payment_id, ' ') <> '', payment_id, NULL) AS payment
    FROM payment_feed
)
SELECT feed_id, received_at, loan AS loan_id, payment AS payment_id, day AS date_paid,
       amount AS amount_paid,
       CASE WHEN payment IS NULL THEN 'no_payment_id'
            WHEN loan IS NULL THEN 'no_loan_id'
            WHEN day IS NULL AND trim(typed.date_paid, ' ') <> '' THEN 'bad_date'
            WHEN amount IS NULL AND trim(typed.amount_paid, ' ') <> '' THEN 'bad_amount'
       END AS reject_reason
FROM typed
