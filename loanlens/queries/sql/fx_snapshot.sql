WITH elements AS (
    SELECT response_id, fetched_at,
           unnest(json_extract(if(json_valid(payload), payload, NULL), '$.to[*]')) AS element
    FROM fx_responses
)
SELECT response_id, fetched_at AS rate_timestamp, 'USD' AS currency_from,
       TRY_CAST(json_extract(element, '$.units_per_usd')::VARCHAR AS DOUBLE)
           AS usd_to_currency_rate,
       TRY_CAST(json_extract(element, '$.usd_per_unit')::VARCHAR AS DOUBLE)
           AS currency_to_usd_rate,
       json_extract_string(element, '$.currency') AS currency_to
FROM elements
WHERE currency_to IN ('NGN', 'GHS', 'KES', 'UGX', 'MAD', 'XOF', 'EGP')
