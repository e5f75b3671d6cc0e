-- uses: usable_quotes
WITH hours AS (
    SELECT unnest(range(
        epoch_us(min(fetched_at)) // 86400000000 * 24,
        epoch_us(TIMESTAMP '2022-06-15 12:00:00') // 3600000000
    )) AS slot
    FROM fx_responses
),
wanted AS (
    SELECT slot, unnest(['NGN', 'GHS', 'KES', 'UGX', 'MAD', 'XOF', 'EGP']) AS currency_to
    FROM hours
    WHERE slot % 24 IN (1, 23)
)
SELECT to_timestamp(slot * 3600) AS slot_start, currency_to,
       (
           SELECT count(DISTINCT response_id) FROM fx_responses
           WHERE epoch_us(fetched_at) // 3600000000 = slot
       ) AS responses
FROM wanted
ANTI JOIN (SELECT currency_to, epoch_us(rate_timestamp) // 3600000000 AS slot FROM usable_quotes)
    USING (slot, currency_to)
