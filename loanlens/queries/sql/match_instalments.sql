-- uses: schedule_ledger, payment_ledger
WITH due AS (FROM schedule_ledger WHERE scheduled_date < DATE '2022-06-15')
SELECT due.loan_id, schedule_num, scheduled_date, running_total_expected,
       payment_num, date_paid, running_total_paid,
       if(payment_num IS NULL, NULL, lag(date_paid) OVER in_order) AS prev_date_paid
FROM due
LEFT JOIN payment_ledger AS paid ON paid.loan_id = due.loan_id AND payment_num = schedule_num
WINDOW in_order AS (PARTITION BY due.loan_id ORDER BY schedule_num)
