-- uses: loan_report
FROM loan_report
