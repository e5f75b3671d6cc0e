-- uses: fx_daily_bars
WITH points AS (
    SELECT currency_to, rate_date - DATE '2022-06-15' AS x, ln(median_rate) AS y FROM fx_daily_bars
),
lines AS (
    SELECT currency_to, covar_pop(x, y) / var_pop(x) AS slope, avg(x) AS mean_x, avg(y) AS mean_y,
           count(*) AS fitted_days, unnest(generate_series(1, 30))::INTEGER AS days_ahead
    FROM points
    GROUP BY currency_to
    HAVING count(*) >= 2
)
SELECT currency_to, DATE '2022-06-15' + days_ahead AS forecast_date,
       exp(mean_y + slope * (days_ahead - mean_x)) AS forecast_rate, exp(slope) AS daily_factor,
       fitted_days
FROM lines
