-- Page views per month and distinct pages per borrower over the first three months.
WITH c AS (
  SELECT uid, pid, TRY_CAST(split_part(click_time, '-', 2) AS INTEGER) AS month FROM page_clicks
), a AS (
  SELECT uid, count(*) / 3.0 AS a1, count(DISTINCT pid) AS a2
  FROM c WHERE month BETWEEN 1 AND 12 AND month < 11 GROUP BY uid
)
SELECT u.uid, coalesce(a1, 0) AS click_count_month, CAST(coalesce(a2, 0) AS BIGINT) AS click_class_month
FROM credit_users u LEFT JOIN a ON u.uid = a.uid
