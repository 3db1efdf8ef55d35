-- Rows that belong to no snapshot month, counted by reason.
SELECT table_name,
       CASE WHEN snapshot_date IS NULL THEN 'null_date'
            WHEN day(snapshot_date) <> 1 THEN 'not_month_start'
            WHEN snapshot_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' THEN 'outside_range' END AS reason,
       count(*) AS rows
FROM (
    SELECT 'lms_loan_daily' AS table_name, snapshot_date FROM lms_loan_daily
    UNION ALL SELECT 'features_financials' AS table_name, snapshot_date FROM features_financials
    UNION ALL SELECT 'features_attributes' AS table_name, snapshot_date FROM features_attributes
    UNION ALL SELECT 'feature_clickstream' AS table_name, snapshot_date FROM feature_clickstream
)
WHERE snapshot_date IS NULL OR day(snapshot_date) <> 1 OR snapshot_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
GROUP BY ALL
