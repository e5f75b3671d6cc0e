-- uses: validate_payment_feed, receipts
WITH records AS (
    SELECT payment_id, feed_id, received_at, loan_id, date_paid, amount_paid,
           row_number() OVER (PARTITION BY payment_id ORDER BY received_at, feed_id) AS version
    FROM validate_payment_feed
    WHERE reject_reason IS NULL
),
versions AS (
    SELECT payment_id, version, loan_id, date_paid AS day, amount_paid AS amount FROM records
    UNION ALL
    SELECT payment_id, 0, loan_id, day, amount FROM receipts
),
compared AS (
    SELECT r.* EXCLUDE (version), v.loan_id AS previous_loan_id, day AS previous_date_paid,
           amount AS previous_amount_paid,
           list_filter([
               if(r.loan_id IS DISTINCT FROM v.loan_id, 'loan_id', NULL),
               if(date_paid IS DISTINCT FROM day, 'date_paid', NULL),
               if(amount_paid IS DISTINCT FROM amount, 'amount_paid', NULL)
           ], lambda name: name IS NOT NULL) AS names
    FROM records AS r
    JOIN versions AS v ON v.payment_id = r.payment_id AND v.version = r.version - 1
    QUALIFY row_number() OVER (
        PARTITION BY feed_id
        ORDER BY len(names), v.loan_id NULLS FIRST, day NULLS FIRST, amount NULLS FIRST
    ) = 1
)
SELECT payment_id, feed_id, received_at, array_to_string(names, ',') AS changed,
       * EXCLUDE (payment_id, feed_id, received_at, names)
FROM compared
WHERE len(names) > 0
