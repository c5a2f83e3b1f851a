-- Decoded monthly borrowing, one row per user and month.
SELECT DISTINCT uid, month, CAST(round_even(pow(5, loan_sum) - 1, 0) AS BIGINT) AS loan_sum
FROM loan_totals
