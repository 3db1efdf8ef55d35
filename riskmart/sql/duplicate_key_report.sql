-- Keys on more than one row of a table, and how many different rows they hold.
SELECT 'lms_loan_daily' AS table_name, loan_id AS key_id, snapshot_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM lms_loan_daily GROUP BY ALL) GROUP BY ALL HAVING sum(copies) > 1
UNION ALL
SELECT 'features_financials' AS table_name, Customer_ID AS key_id, snapshot_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM features_financials GROUP BY ALL) GROUP BY ALL HAVING sum(copies) > 1
UNION ALL
SELECT 'features_attributes' AS table_name, Customer_ID AS key_id, snapshot_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM features_attributes GROUP BY ALL) GROUP BY ALL HAVING sum(copies) > 1
UNION ALL
SELECT 'feature_clickstream' AS table_name, Customer_ID AS key_id, snapshot_date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM feature_clickstream GROUP BY ALL) GROUP BY ALL HAVING sum(copies) > 1
