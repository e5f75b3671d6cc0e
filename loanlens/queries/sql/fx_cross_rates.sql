-- uses: usable_quotes
SELECT rate_timestamp, sold.currency_to AS currency_from, bought.currency_to,
       bought.rate / sold.rate AS cross_rate
FROM usable_quotes AS sold
JOIN usable_quotes AS bought USING (rate_timestamp)
WHERE sold.currency_to <> bought.currency_to
