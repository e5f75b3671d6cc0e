-- uses: loan_master, monthly_positions
WITH exits AS (
    SELECT credit_band, months_on_book AS exit_age, aging_bucket = 'over_90' AS is_default
    FROM monthly_positions
    JOIN loan_master USING (loan_id)
    QUALIFY months_on_book = coalesce(
        min(months_on_book) FILTER (aging_bucket IN ('over_90', 'closed'))
            OVER (PARTITION BY loan_id),
        max(months_on_book) OVER (PARTITION BY loan_id)
    )
),
ages AS (
    SELECT credit_band, unnest(generate_series(1, max(exit_age))) AS months_on_book
    FROM exits
    GROUP BY credit_band
),
counts AS (
    SELECT credit_band, months_on_book, count(*) AS loans_at_risk,
           count(*) FILTER (exit_age = months_on_book AND is_default) AS defaulted,
           count(*) FILTER (exit_age = months_on_book AND NOT is_default) AS censored
    FROM ages
    JOIN exits USING (credit_band)
    WHERE exit_age >= months_on_book
    GROUP BY ALL
)
SELECT *, product(1 - defaulted / loans_at_risk)
    OVER (PARTITION BY credit_band ORDER BY months_on_book) AS survival
FROM counts
