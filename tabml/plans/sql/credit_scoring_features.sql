-- Scoring table of the loan forecast: the 18 per-borrower features rebuilt over
-- four months (August to November), without a label.
WITH o AS (
  SELECT uid, cate_id, TRY_CAST(split_part(buy_time, '-', 2) AS INTEGER) AS month,
         coalesce(price, 0) AS price, coalesce(qty, 0) AS qty, coalesce(discount, 0) AS discount
  FROM credit_orders
), k AS (
  SELECT uid, cate_id, qty, round_even(pow(5, price) - 1, 0) AS price,
         round_even(pow(5, discount) - 1, 0) AS discount
  FROM o WHERE month BETWEEN 1 AND 12 AND month < 8 + 4
), cm AS (
  SELECT cate_id, avg(price) AS cate_mean FROM k WHERE price <> 0 GROUP BY cate_id
), p AS (
  SELECT k.uid, k.qty, k.discount, CASE WHEN k.price <= 0 THEN cm.cate_mean ELSE k.price END AS price
  FROM k LEFT JOIN cm ON k.cate_id = cm.cate_id
), r AS (
  SELECT *, CASE WHEN price * qty - discount < 0 THEN 0.0 ELSE price * qty - discount END AS real_price
  FROM p
), f AS (
  SELECT uid, real_price, discount,
         CASE WHEN qty = 0 THEN NULL ELSE (real_price + discount) / qty END AS per_price,
         1 - CASE WHEN price * qty = 0 THEN NULL ELSE real_price / (price * qty) END AS discount_ratio
  FROM r
), oa AS (
  SELECT uid, avg(real_price) AS price_sum_mean, avg(per_price) AS price_mean,
         avg(discount_ratio) AS discount_ratio_mean, count(*) / 4.0 AS buy_count_month,
         coalesce(sum(real_price), 0) / 4.0 AS price_sum_month,
         coalesce(sum(discount), 0) / 4.0 AS discount_sum_month
  FROM f GROUP BY uid
), l AS (
  SELECT uid, TRY_CAST(split_part(loan_time, '-', 2) AS INTEGER) AS month,
         CAST(round_even(pow(5, loan_amount) - 1, 0) AS BIGINT) AS amount, plannum
  FROM credit_loans
), la AS (
  SELECT uid, coalesce(sum(amount), 0) / 4.0 AS loan_sum_month, count(*) / 4.0 AS loan_count_month,
         coalesce(sum(CASE WHEN plannum = 0 THEN NULL ELSE amount / plannum END), 0) / 4.0 AS ave_loan_sum,
         avg(amount) AS loan_mean, avg(plannum) AS plannum_mean
  FROM l WHERE month BETWEEN 1 AND 12 AND month < 8 + 4 GROUP BY uid
), c AS (
  SELECT uid, pid, TRY_CAST(split_part(click_time, '-', 2) AS INTEGER) AS month FROM page_clicks
), ca AS (
  SELECT uid, count(*) / 4.0 AS click_count_month, count(DISTINCT pid) AS click_class_month
  FROM c WHERE month BETWEEN 1 AND 12 AND month < 8 + 4 GROUP BY uid
), j AS (
  SELECT u.uid, u.age, u.sex, CAST(round_even(pow(5, u."limit") - 1, 0) AS BIGINT) AS lim,
         oa.*, la.*, ca.*
  FROM credit_users u LEFT JOIN oa ON u.uid = oa.uid LEFT JOIN la ON u.uid = la.uid
       LEFT JOIN ca ON u.uid = ca.uid
)
SELECT uid, coalesce(age, 0) AS age, coalesce(sex, 0) AS sex,
       coalesce(price_sum_mean, 0) AS price_sum_mean, coalesce(price_mean, 0) AS price_mean,
       coalesce(discount_ratio_mean, 0) AS discount_ratio_mean,
       coalesce(buy_count_month, 0) AS buy_count_month, coalesce(price_sum_month, 0) AS price_sum_month,
       coalesce(discount_sum_month, 0) AS discount_sum_month,
       coalesce(loan_sum_month, 0) AS loan_sum_month, coalesce(loan_count_month, 0) AS loan_count_month,
       coalesce(ave_loan_sum, 0) AS ave_loan_sum, coalesce(loan_mean, 0) AS loan_mean,
       coalesce(plannum_mean, 0) AS plannum_mean,
       coalesce(click_count_month, 0) AS click_count_month,
       CAST(coalesce(click_class_month, 0) AS BIGINT) AS click_class_month,
       coalesce(lim, 0) AS "limit",
       coalesce(price_sum_month - loan_sum_month, 0) AS diff_mean,
       coalesce(loan_sum_month * 4 - lim, 0) AS diff
FROM j
