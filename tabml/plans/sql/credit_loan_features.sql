-- Five borrowing features per borrower over the first three months.
WITH l AS (
  SELECT uid, TRY_CAST(split_part(loan_time, '-', 2) AS INTEGER) AS month,
         CAST(round_even(pow(5, loan_amount) - 1, 0) AS BIGINT) AS amount, plannum
  FROM credit_loans
), a AS (
  SELECT uid, coalesce(sum(amount), 0) / 3.0 AS a1, count(*) / 3.0 AS a2,
         coalesce(sum(CASE WHEN plannum = 0 THEN NULL ELSE amount / plannum END), 0) / 3.0 AS a3,
         avg(amount) AS a4, avg(plannum) AS a5
  FROM l WHERE month BETWEEN 1 AND 12 AND month < 11 GROUP BY uid
)
SELECT u.uid, coalesce(a1, 0) AS loan_sum_month, coalesce(a2, 0) AS loan_count_month,
       coalesce(a3, 0) AS ave_loan_sum, coalesce(a4, 0) AS loan_mean, coalesce(a5, 0) AS plannum_mean
FROM credit_users u LEFT JOIN a ON u.uid = a.uid
