-- Roll rates: per snapshot month, loans moving between days-past-due buckets by the next month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) AS t(m)
),
typed AS (
    SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num,
           CAST(loan_amt AS FLOAT) AS loan_amt, CAST(due_amt AS FLOAT) AS due_amt,
           CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
           CAST(balance AS FLOAT) AS balance, snapshot_date
    FROM lms_loan_daily
    WHERE snapshot_date IN (SELECT month_start FROM months)
),
missed AS (
    SELECT *,
           TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / NULLIF(CAST(due_amt AS DOUBLE), 0)) AS INTEGER) AS raw_missed
    FROM typed
),
filled AS (
    SELECT loan_id, Customer_ID, loan_start_date,
           coalesce(tenure, 0) AS tenure,
           coalesce(installment_num, 0) AS installment_num,
           coalesce(loan_amt, CAST(0 AS FLOAT)) AS loan_amt,
           coalesce(due_amt, CAST(0 AS FLOAT)) AS due_amt,
           coalesce(paid_amt, CAST(0 AS FLOAT)) AS paid_amt,
           coalesce(overdue_amt, CAST(0 AS FLOAT)) AS overdue_amt,
           coalesce(balance, CAST(0 AS FLOAT)) AS balance,
           snapshot_date,
           coalesce(installment_num, 0) AS mob,
           coalesce(raw_missed, 0) AS installments_missed
    FROM missed
),
dated AS (
    SELECT *,
           CASE WHEN installments_missed > 0
                THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM filled
),
silver_loans AS (
    SELECT *,
           CAST(CASE WHEN overdue_amt > 0 THEN datediff('day', first_missed_date, snapshot_date) ELSE 0 END
                AS INTEGER) AS dpd
    FROM dated
),
states AS (
    SELECT loan_id, snapshot_date,
           CASE WHEN max(dpd) IS NULL THEN 0
                WHEN max(dpd) >= 90 THEN 5
                WHEN max(dpd) >= 60 THEN 4
                WHEN max(dpd) >= 30 THEN 3
                WHEN max(dpd) >= 1 THEN 2
                ELSE 1 END AS level
    FROM silver_loans
    GROUP BY loan_id, snapshot_date
),
counts AS (
    SELECT a.snapshot_date, a.level AS before, b.level AS after, CAST(count(*) AS BIGINT) AS loans
    FROM states AS a
    JOIN states AS b ON a.loan_id = b.loan_id AND b.snapshot_date = CAST(a.snapshot_date + INTERVAL 1 MONTH AS DATE)
    GROUP BY a.snapshot_date, a.level, b.level
),
names AS (SELECT ['unknown', 'current', '1-29', '30-59', '60-89', '90+'] AS name)
SELECT snapshot_date, name[before + 1] AS from_bucket, name[after + 1] AS to_bucket,
       CASE WHEN before = 0 OR after = 0 THEN 'unknown'
            WHEN after > before THEN 'forward'
            WHEN after < before THEN 'cure'
            ELSE 'stay' END AS movement,
       loans, CAST(loans AS DOUBLE) / sum(loans) OVER (PARTITION BY snapshot_date, before) AS share
FROM counts, names
