-- Folds over each loan's payment days and then today, in whole cents.
-- uses: chosen_loans, receipts
WITH accruing AS (
    SELECT loan_id, date_of_release, (loan_amount::DECIMAL(28, 2) * 100)::HUGEINT AS lent,
           (TRY_CAST(interest_rate::VARCHAR AS DECIMAL(18, 2)) * 100)::HUGEINT AS basis_points
    FROM chosen_loans
    WHERE date_of_release < DATE '2022-06-15' AND loan_amount > 0
      AND interest_rate BETWEEN 0 AND 100
),
days AS (
    SELECT loan_id, greatest(day, date_of_release) AS day, (sum(amount) * 100)::HUGEINT AS paid
    FROM accruing
    JOIN receipts USING (loan_id)
    WHERE amount IS NOT NULL AND receipts.day < DATE '2022-06-15'
    GROUP BY ALL
    UNION ALL
    SELECT loan_id, DATE '2022-06-15', 0 FROM accruing
),
-- The principal is always the sum lent, less the payments, plus the part of them that was interest.
folded AS (
    SELECT loan_id, lent, list_reduce(
        list(
            {'day': day, 'paid': paid, 'accrued': 0::HUGEINT, 'interest': 0::HUGEINT} ORDER BY day
        ),
        lambda so_far, step: [
            {
                'day': step.day,
                'paid': so_far.paid + step.paid,
                'accrued': accrued,
                'interest': least(so_far.interest + greatest(step.paid, 0), accrued)
            }
            FOR accrued IN [
                so_far.accrued + (
                    greatest(lent - so_far.paid + so_far.interest, 0) * basis_points
                        * (step.day - so_far.day) + 1825000
                ) // 3650000
            ]
        ][1],
        {'day': date_of_release, 'paid': 0::HUGEINT, 'accrued': 0::HUGEINT, 'interest': 0::HUGEINT}
    ) AS totals
    FROM accruing
    JOIN days USING (loan_id)
    GROUP BY loan_id, date_of_release, lent, basis_points
)
SELECT loan_id, totals.paid::DECIMAL(28, 0) * 0.01 AS total_paid,
       totals.interest::DECIMAL(28, 0) * 0.01 AS interest_paid,
       (totals.accrued - totals.interest)::DECIMAL(28, 0) * 0.01 AS interest_owed,
       (lent - totals.paid + totals.interest)::DECIMAL(28, 0) * 0.01 AS principal_left
FROM folded
