-- Loans, decoded amount and instalments per user and calendar month of well-formed loan times.
SELECT uid, substr(loan_time, 1, 7) AS month, CAST(count(*) AS BIGINT) AS loans,
       CAST(coalesce(sum(CAST(round_even(pow(5, loan_amount) - 1, 0) AS BIGINT)), 0) AS BIGINT) AS amount,
       CAST(coalesce(sum(plannum), 0) AS BIGINT) AS instalments
FROM credit_loans
WHERE regexp_full_match(loan_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY uid, substr(loan_time, 1, 7)
