-- uses: positions
SELECT loan_id, snapshot_date,
       row_number() OVER (PARTITION BY loan_id ORDER BY snapshot_date) AS months_on_book,
       * EXCLUDE (loan_id, snapshot_date)
FROM positions
WHERE snapshot_date <= DATE '2022-06-01'
