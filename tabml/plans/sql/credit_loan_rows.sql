-- Loan rows of the first three months with decoded amount and per-instalment repayment.
WITH l AS (
  SELECT uid, TRY_CAST(split_part(loan_time, '-', 2) AS INTEGER) AS month, loan_amount, plannum
  FROM credit_loans
)
SELECT uid, month, CAST(round_even(pow(5, loan_amount) - 1, 0) AS BIGINT) AS amount, plannum,
       CASE WHEN plannum = 0 THEN NULL
            ELSE CAST(round_even(pow(5, loan_amount) - 1, 0) AS BIGINT) / plannum END AS instalment
FROM l WHERE month BETWEEN 1 AND 12 AND month < 11
