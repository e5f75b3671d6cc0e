WITH RECURSIVE listed AS (FROM loans WHERE borrower_id <> '' AND loan_id <> ''),
links AS (
    SELECT DISTINCT a.borrower_id AS one, b.borrower_id AS other
    FROM listed AS a
    JOIN listed AS b USING (loan_id)
),
reach AS (
    SELECT one AS borrower_id, other AS reached FROM links
    UNION
    SELECT borrower_id, other FROM reach JOIN links ON one = reached
),
members AS (SELECT borrower_id, min(reached) AS group_id FROM reach GROUP BY borrower_id),
group_loans AS (
    SELECT group_id, loan_id, coalesce(max(loan_amount), 0) AS principal
    FROM listed
    JOIN members USING (borrower_id)
    GROUP BY ALL
)
SELECT borrower_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_borrowers,
       group_loans, group_principal
FROM members
JOIN (
    SELECT group_id, count(*) AS group_loans, sum(principal) AS group_principal
    FROM group_loans
    GROUP BY group_id
) USING (group_id)
