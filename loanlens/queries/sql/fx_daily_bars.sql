-- uses: usable_quotes
SELECT currency_to, make_timestamp(epoch_us(rate_timestamp))::DATE AS rate_date,
       count(*) AS quote_count, arg_min(rate, rate_timestamp) AS open_rate, max(rate) AS high_rate,
       min(rate) AS low_rate, arg_max(rate, rate_timestamp) AS close_rate,
       median(rate) AS median_rate
FROM usable_quotes
GROUP BY ALL
