-- uses: positions
SELECT * EXCLUDE (snapshot_date)
FROM positions
WHERE snapshot_date = DATE '2022-06-15'
