SELECT *, make_timestamp(epoch_us(rate_timestamp))::DATE AS rate_date
FROM rates
WHERE rate_date IS DISTINCT FROM DATE '2022-06-15'
