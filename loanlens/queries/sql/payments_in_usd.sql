-- uses: receipts, fx_rate_calendar
SELECT loan_id, payment_id, day AS date_paid, amount AS amount_paid, usd_to_currency_rate, age_days,
       amount::DOUBLE / usd_to_currency_rate AS amount_usd
FROM receipts
LEFT JOIN fx_rate_calendar ON currency_to = 'NGN' AND rate_date = day
