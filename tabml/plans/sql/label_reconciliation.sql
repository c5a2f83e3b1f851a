WITH labels AS (
    SELECT DISTINCT uid, month, CAST(round_even(pow(5, loan_sum) - 1, 0) AS BIGINT) AS label_sum FROM loan_totals
), logged AS (
    SELECT uid, substr(loan_time, 1, 7) AS month,
           CAST(coalesce(sum(round_even(pow(5, loan_amount) - 1, 0)), 0) AS BIGINT) AS log_sum
    FROM (SELECT DISTINCT * FROM credit_loans)
    WHERE try_strptime(loan_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND substr(loan_time, 1, 7) IN (SELECT month FROM loan_totals)
    GROUP BY ALL
)
SELECT uid, month, label_sum, log_sum,
       CASE WHEN log_sum IS NULL THEN 'label_only' WHEN label_sum IS NULL THEN 'log_only'
            WHEN label_sum = log_sum THEN 'match' ELSE 'differs' END AS status
FROM labels FULL JOIN logged USING (uid, month)
