-- Loans and months whose balance or arrears follow from no row of the month before.
WITH loans AS (
    SELECT row_number() OVER () AS id, *
    FROM lms_loan_daily
    WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'
),
compared AS (
    SELECT
        now.id,
        abs(now.balance - (old.balance - now.paid_amt)) AS balance_off,
        old.overdue_amt + now.due_amt - now.paid_amt AS due,
        abs(now.overdue_amt - CASE WHEN due < 0 THEN 0 ELSE due END) AS arrears_off
    FROM loans AS now
    JOIN loans AS old ON old.loan_id = now.loan_id AND old.snapshot_date = now.snapshot_date - INTERVAL 1 MONTH
),
broken AS (
    SELECT id, min(balance_off) > 0.005 AS balance_breaks, min(arrears_off) > 0.005 AS arrears_breaks
    FROM compared
    GROUP BY id
)
SELECT
    loan_id,
    snapshot_date,
    count(*) AS rows,
    count(*) FILTER (balance_breaks) AS balance_breaks,
    count(*) FILTER (arrears_breaks) AS arrears_breaks
FROM loans
LEFT JOIN broken USING (id)
GROUP BY loan_id, snapshot_date
HAVING count(*) FILTER (balance_breaks) > 0 OR count(*) FILTER (arrears_breaks) > 0
