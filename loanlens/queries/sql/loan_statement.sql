-- uses: dated_entries
SELECT loan_id, row_number() OVER lines AS line_num, day AS entry_date, entry_kind, entry_id,
       amount,
       coalesce(sum(if(entry_kind = 'payment', -amount, amount)) OVER lines, 0) AS balance
FROM dated_entries
WHERE day < DATE '2022-06-15'
WINDOW lines AS (
    PARTITION BY loan_id
    ORDER BY day, entry_kind, entry_id NULLS FIRST, amount NULLS FIRST
    ROWS UNBOUNDED PRECEDING
)
