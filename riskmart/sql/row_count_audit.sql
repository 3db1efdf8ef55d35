-- Raw rows per source table and month start, empty months as zero.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS t(m)
),
dates AS (
    SELECT 'lms_loan_daily' AS table_name, snapshot_date FROM lms_loan_daily
    UNION ALL SELECT 'features_financials', snapshot_date FROM features_financials
    UNION ALL SELECT 'features_attributes', snapshot_date FROM features_attributes
    UNION ALL SELECT 'feature_clickstream', snapshot_date FROM feature_clickstream
),
tables AS (
    SELECT * FROM (VALUES ('lms_loan_daily'), ('features_financials'), ('features_attributes'),
                          ('feature_clickstream')) AS t(table_name)
)
SELECT t.table_name, m.month_start AS snapshot_date, count(d.snapshot_date) AS rows
FROM tables AS t CROSS JOIN months AS m
LEFT JOIN dates AS d ON d.table_name = t.table_name AND d.snapshot_date = m.month_start
GROUP BY t.table_name, m.month_start
