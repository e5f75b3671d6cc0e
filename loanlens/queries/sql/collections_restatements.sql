-- uses: validate_payment_feed, receipts
WITH records AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on
    FROM validate_payment_feed
    WHERE reject_reason IS NULL
),
days AS (
    SELECT DISTINCT unnest([received_on, received_on - 1]) AS known_date FROM records
),
books AS (
    SELECT known_date, day, amount
    FROM receipts
    LEFT JOIN (SELECT payment_id, min(received_on) AS fed_on FROM records GROUP BY ALL)
        USING (payment_id)
    JOIN days ON known_date < coalesce(fed_on, DATE '9999-12-31')
    UNION ALL
    SELECT known_date, date_paid, amount_paid
    FROM records
    JOIN days ON received_on <= known_date
    QUALIFY row_number() OVER (
        PARTITION BY known_date, payment_id ORDER BY received_at DESC, feed_id DESC
    ) = 1
),
figures AS (
    SELECT known_date, date_trunc('month', day)::DATE AS paid_month, count(*) AS payments,
           sum(amount) AS collected
    FROM books
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT known_date, paid_month, coalesce(old.payments, 0) AS payments_before,
       coalesce(new.payments, 0) AS payments_after, coalesce(old.collected, 0) AS collected_before,
       coalesce(new.collected, 0) AS collected_after
FROM figures AS new
FULL JOIN (SELECT * REPLACE (known_date + 1 AS known_date) FROM figures) AS old
    USING (known_date, paid_month)
WHERE known_date IN (SELECT received_on FROM records)
  AND (payments_before <> payments_after OR collected_before <> collected_after)
