-- Six spending features per borrower over the first three months.
WITH o AS (
  SELECT uid, cate_id, TRY_CAST(split_part(buy_time, '-', 2) AS INTEGER) AS month,
         coalesce(price, 0) AS price, coalesce(qty, 0) AS qty, coalesce(discount, 0) AS discount
  FROM credit_orders
), k AS (
  SELECT uid, cate_id, qty, round_even(pow(5, price) - 1, 0) AS price,
         round_even(pow(5, discount) - 1, 0) AS discount
  FROM o WHERE month BETWEEN 1 AND 12 AND month < 11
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
), a AS (
  SELECT uid, avg(real_price) AS a1, avg(per_price) AS a2, avg(discount_ratio) AS a3,
         count(*) / 3.0 AS a4, coalesce(sum(real_price), 0) / 3.0 AS a5,
         coalesce(sum(discount), 0) / 3.0 AS a6
  FROM f GROUP BY uid
)
SELECT u.uid, coalesce(a1, 0) AS price_sum_mean, coalesce(a2, 0) AS price_mean,
       coalesce(a3, 0) AS discount_ratio_mean, coalesce(a4, 0) AS buy_count_month,
       coalesce(a5, 0) AS price_sum_month, coalesce(a6, 0) AS discount_sum_month
FROM credit_users u LEFT JOIN a ON u.uid = a.uid
