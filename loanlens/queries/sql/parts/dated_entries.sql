-- Instalments and payments that have a loan and a date.
-- uses: instalments, receipts
FROM (
    SELECT loan_id, 'instalment' AS entry_kind, schedule_id AS entry_id, day, amount
    FROM instalments
    UNION ALL
    SELECT loan_id, 'payment', payment_id, day, amount FROM receipts
)
WHERE loan_id IS NOT NULL AND day IS NOT NULL
