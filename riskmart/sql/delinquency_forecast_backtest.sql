-- Loans expected to be 60 days past due in the months after 2024-12-01, from earlier moves between states, and what happened.
WITH RECURSIVE months AS (
    SELECT CAST(m AS DATE) AS month_start
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-10-01', INTERVAL 1 MONTH) AS t(m)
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
    SELECT loan_id, snapshot_date, max(installments_missed) AS state, max(mob) AS mob
    FROM silver_loans WHERE snapshot_date <= DATE '2024-12-01' GROUP BY ALL
),
moves AS (
    SELECT a.state, b.state AS to_state, count(*) AS n
    FROM states AS a JOIN states AS b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
    GROUP BY ALL
),
shares AS (SELECT state, to_state, n / sum(n) OVER (PARTITION BY state) AS share FROM moves),
open_loans AS (SELECT loan_id, state, mob FROM states WHERE snapshot_date = DATE '2024-12-01'),
paths AS (
    SELECT 0 AS h, mob, state, CAST(count(*) AS DOUBLE) AS n FROM open_loans GROUP BY ALL
    UNION ALL
    SELECT h + 1, mob, coalesce(to_state, state), sum(n * coalesce(share, 1))
    FROM paths LEFT JOIN shares USING (state) WHERE h < 10 AND mob + h < 10 GROUP BY ALL
),
ahead AS (SELECT h, CAST(DATE '2024-12-01' + to_months(CAST(h AS INTEGER)) AS DATE) AS snapshot_date FROM range(1, 11) AS r(h)),
expected AS (
    SELECT snapshot_date, sum(n) AS n FROM ahead JOIN paths USING (h)
    WHERE state > 0 AND datediff('day', CAST(snapshot_date - to_months(state) AS DATE), snapshot_date) >= 60
    GROUP BY ALL
),
seen AS (
    SELECT a.snapshot_date, s.loan_id, max(s.dpd) AS dpd
    FROM ahead AS a JOIN silver_loans AS s USING (snapshot_date) JOIN open_loans AS o ON o.loan_id = s.loan_id AND o.mob + a.h <= 10
    GROUP BY ALL
)
SELECT snapshot_date,
       (SELECT count(*) FROM open_loans WHERE mob + h <= 10) AS loans,
       coalesce((SELECT n FROM expected AS e WHERE e.snapshot_date = a.snapshot_date), 0) AS expected_bads,
       (SELECT count(*) FROM seen AS s WHERE s.snapshot_date = a.snapshot_date) AS observed_loans,
       (SELECT count(*) FROM seen AS s WHERE s.snapshot_date = a.snapshot_date AND dpd >= 60) AS actual_bads
FROM ahead AS a
