WITH quotes AS (
    SELECT *, make_timestamp(epoch_us(rate_timestamp))::DATE AS rate_date,
           usd_to_currency_rate * currency_to_usd_rate AS round_trip,
           ln(if(isfinite(usd_to_currency_rate) AND usd_to_currency_rate > 0,
                 usd_to_currency_rate, NULL)) AS log_rate,
           isfinite(usd_to_currency_rate) AND usd_to_currency_rate > 0
               AND isfinite(currency_to_usd_rate) AND currency_to_usd_rate > 0 AS is_usable
    FROM rates
),
medians AS (
    SELECT currency_to, rate_date, median(usd_to_currency_rate) AS rate
    FROM quotes
    WHERE log_rate IS NOT NULL
    GROUP BY ALL
),
usual AS (
    SELECT currency_to, rate_date, ln(around[len(around) // 2 + 1]) AS log_usual
    FROM (
        SELECT *, list_sort(list(rate) OVER (
            PARTITION BY currency_to ORDER BY rate_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
        )) AS around
        FROM medians
    )
),
calendar AS (
    SELECT unnest(generate_series(min(rate_date), DATE '2022-06-15', INTERVAL 1 DAY))::DATE
        AS rate_date
    FROM quotes
),
days AS (
    SELECT rate_date, count(rate_timestamp) AS stored_rows,
           count(DISTINCT rate_timestamp) > 1 AS several_snapshots,
           count(rate_timestamp) FILTER (is_usable IS NOT TRUE) AS bad_quotes,
           count(*) FILTER (is_usable AND abs(round_trip - 1) > 0.001) AS inverse_mismatches,
           count(*) FILTER (4 * abs(log_rate + log_usual) < abs(log_rate - log_usual))
               AS swapped_quotes,
           count(rate_timestamp) FILTER (currency_from IS DISTINCT FROM 'USD') AS other_bases,
           list(currency_to) AS quoted
    FROM calendar
    LEFT JOIN quotes USING (rate_date)
    LEFT JOIN usual USING (currency_to, rate_date)
    GROUP BY rate_date
)
FROM (
    SELECT * EXCLUDE (quoted), coalesce(array_to_string([
        code FOR code IN ['EGP', 'GHS', 'KES', 'MAD', 'NGN', 'UGX', 'XOF']
        IF NOT list_contains(quoted, code)
    ], ','), '') AS missing_currencies
    FROM days
)
WHERE stored_rows <> 7 OR several_snapshots OR bad_quotes > 0 OR inverse_mismatches > 0
   OR swapped_quotes > 0 OR other_bases > 0 OR missing_currencies <> ''
