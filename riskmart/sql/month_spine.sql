-- Month starts of the range with the loan rows dated on each.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS t(m)
)
SELECT m.month_start, count(l.snapshot_date) AS loan_rows
FROM months AS m LEFT JOIN lms_loan_daily AS l ON l.snapshot_date = m.month_start
GROUP BY m.month_start
