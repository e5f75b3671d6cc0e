-- uses: fx_snapshot
WITH responses AS (
    SELECT response_id, fetched_at, count(*) AS copies,
           bool_or(json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT') AS is_object
    FROM fx_responses
    GROUP BY ALL
),
quotes AS (
    SELECT *, usd_to_currency_rate * currency_to_usd_rate AS round_trip,
           isfinite(usd_to_currency_rate) AND usd_to_currency_rate > 0
               AND isfinite(currency_to_usd_rate) AND currency_to_usd_rate > 0 AS is_usable
    FROM fx_snapshot
),
counted AS (
    SELECT response_id, fetched_at, copies, is_object, list(currency_to) AS quoted,
           count(currency_to) // copies AS quote_count, count(DISTINCT currency_to) AS currencies,
           count(*) FILTER (is_usable) // copies AS usable,
           count(*) FILTER (is_usable AND abs(round_trip - 1) > 0.001) // copies AS mismatches
    FROM responses
    LEFT JOIN quotes USING (response_id)
    GROUP BY response_id, fetched_at, copies, is_object
)
SELECT response_id, fetched_at, copies,
       CASE WHEN is_object IS NOT TRUE THEN 'unreadable'
            WHEN currencies = 0 THEN 'no_quotes'
            WHEN currencies < 7 THEN 'incomplete'
            ELSE 'complete'
       END AS status,
       coalesce(array_to_string([
           code FOR code IN ['EGP', 'GHS', 'KES', 'MAD', 'NGN', 'UGX', 'XOF']
           IF NOT list_contains(quoted, code)
       ], ','), '') AS missing_currencies,
       quote_count - currencies AS repeated_quotes, quote_count - usable AS bad_quotes,
       mismatches AS inverse_mismatches
FROM counted
