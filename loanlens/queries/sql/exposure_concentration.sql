-- uses: loan_master, arrears_aging
WITH exposures AS (
    SELECT state, borrower_id, sum(outstanding) AS exposure
    FROM loan_master
    JOIN arrears_aging USING (loan_id)
    WHERE borrower_id IS NOT NULL
    GROUP BY ALL
    HAVING exposure > 0
),
ranked AS (
    SELECT *, sum(exposure) OVER (PARTITION BY state) AS state_total,
           exposure::DOUBLE / state_total::DOUBLE AS part,
           row_number() OVER largest_first AS place,
           (sum(exposure) OVER largest_first) - exposure AS held_by_larger
    FROM exposures
    WINDOW largest_first AS (PARTITION BY state ORDER BY exposure DESC, borrower_id)
)
SELECT state, count(*) AS borrower_count, sum(exposure) AS outstanding,
       arg_min(borrower_id, place) AS largest_borrower_id, max(part) AS largest_share,
       sum(part) FILTER (place <= 10) AS top10_share, sum(part * part) AS herfindahl_index,
       count(*) FILTER (held_by_larger * 2 < state_total) AS borrowers_for_half
FROM ranked
GROUP BY state
