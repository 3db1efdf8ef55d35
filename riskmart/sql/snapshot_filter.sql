-- Loan rows dated exactly on a month start of the range.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT * FROM lms_loan_daily WHERE snapshot_date IN (SELECT month_start FROM months)
