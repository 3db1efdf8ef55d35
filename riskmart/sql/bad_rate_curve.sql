-- Share of rows at or past 60 dpd per mob, loans started before 2024, before maturity.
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
)
SELECT mob, count(*) AS rows, avg(CASE WHEN dpd >= 60 THEN 1 ELSE 0 END) AS bad_rate
FROM silver_loans
WHERE loan_start_date < DATE '2024-01-01' AND installment_num < 10
GROUP BY mob
ORDER BY mob
