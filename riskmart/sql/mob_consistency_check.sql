-- Loan rows whose instalment number differs from the calendar months since the start.
SELECT loan_id, snapshot_date, installment_num,
       CAST(12 * (year(snapshot_date) - year(loan_start_date)) + (month(snapshot_date) - month(loan_start_date))
            AS INTEGER) AS expected_installment
FROM lms_loan_daily
WHERE loan_start_date IS NOT NULL AND snapshot_date IS NOT NULL AND installment_num IS NOT NULL
  AND installment_num <> 12 * (year(snapshot_date) - year(loan_start_date))
                         + (month(snapshot_date) - month(loan_start_date))
