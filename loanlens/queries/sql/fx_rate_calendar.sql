WITH usable AS (
    SELECT *, make_timestamp(epoch_us(rate_timestamp))::DATE AS quoted_on
    FROM rates
    WHERE currency_from = 'USD' AND currency_to IS NOT NULL AND quoted_on <= DATE '2022-06-15'
      AND isfinite(usd_to_currency_rate) AND usd_to_currency_rate > 0
),
calendar AS (
    SELECT currency_to,
           unnest(generate_series(min(quoted_on), DATE '2022-06-15', INTERVAL 1 DAY))::DATE
               AS rate_date
    FROM usable
    GROUP BY currency_to
),
in_force AS (
    SELECT currency_to, rate_date, max(quoted_on) AS quoted_on,
           max({'instant': rate_timestamp, 'rate': usd_to_currency_rate}) AS quote
    FROM calendar
    JOIN usable USING (currency_to)
    WHERE usable.quoted_on <= rate_date
    GROUP BY ALL
)
SELECT currency_to, rate_date, quote.instant AS rate_timestamp, quote.rate AS usd_to_currency_rate,
       rate_date - quoted_on AS age_days
FROM in_force
