-- uses: loan_master, arrears_aging
WITH regions AS (
    SELECT ['city', 'state', NULL, 'book'][grouping(state, city) + 1] AS region_level,
           coalesce(state, 'ALL') AS state, coalesce(city, 'ALL') AS city,
           count(*) AS loan_count, count(*) FILTER (a.outstanding > 0) AS open_loans,
           coalesce(sum(a.outstanding), 0) AS outstanding,
           coalesce(sum(arrears_amount), 0) AS arrears_amount,
           coalesce(sum(a.outstanding) FILTER (days_overdue > 30), 0) AS outstanding_over_30,
           coalesce(sum(a.outstanding) FILTER (days_overdue > 90), 0) AS outstanding_over_90
    FROM loan_master AS m
    JOIN arrears_aging AS a USING (loan_id)
    GROUP BY ROLLUP (m.state, m.city)
)
SELECT *, outstanding_over_30::DOUBLE / nullif(outstanding, 0)::DOUBLE AS par30_ratio,
       outstanding_over_90::DOUBLE / nullif(outstanding, 0)::DOUBLE AS par90_ratio
FROM regions
