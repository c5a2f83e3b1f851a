-- Good and bad row counts of the five credit logs: a row is bad when its uid is
-- null or its time text has no month 1..12 as second dash-separated field.
WITH checked AS (
  SELECT 'credit_users' AS table_name, uid IS NULL AS bad FROM credit_users
  UNION ALL SELECT 'credit_orders', uid IS NULL OR coalesce(TRY_CAST(split_part(buy_time, '-', 2) AS INTEGER) NOT BETWEEN 1 AND 12, true) FROM credit_orders
  UNION ALL SELECT 'credit_loans', uid IS NULL OR coalesce(TRY_CAST(split_part(loan_time, '-', 2) AS INTEGER) NOT BETWEEN 1 AND 12, true) FROM credit_loans
  UNION ALL SELECT 'page_clicks', uid IS NULL OR coalesce(TRY_CAST(split_part(click_time, '-', 2) AS INTEGER) NOT BETWEEN 1 AND 12, true) FROM page_clicks
  UNION ALL SELECT 'loan_totals', uid IS NULL OR coalesce(TRY_CAST(split_part(month, '-', 2) AS INTEGER) NOT BETWEEN 1 AND 12, true) FROM loan_totals
), t AS (SELECT DISTINCT table_name FROM checked), s AS (SELECT unnest(['good', 'bad']) AS status)
SELECT t.table_name, s.status,
       CAST((SELECT count(*) FROM checked c WHERE c.table_name = t.table_name
             AND c.bad = (s.status = 'bad')) AS BIGINT) AS rows
FROM t, s
