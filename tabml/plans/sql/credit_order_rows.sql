-- Cleaned purchase rows of the first three months with decoded money, imputed prices
-- and the row-level spending measures.
WITH o AS (
  SELECT uid, cate_id, TRY_CAST(split_part(buy_time, '-', 2) AS INTEGER) AS month,
         coalesce(price, 0) AS price, coalesce(qty, 0) AS qty, coalesce(discount, 0) AS discount
  FROM credit_orders
), k AS (
  SELECT uid, month, cate_id, qty, round_even(pow(5, price) - 1, 0) AS price,
         round_even(pow(5, discount) - 1, 0) AS discount
  FROM o WHERE month BETWEEN 1 AND 12 AND month < 11
), cm AS (
  SELECT cate_id, avg(price) AS cate_mean FROM k WHERE price <> 0 GROUP BY cate_id
), p AS (
  SELECT k.uid, k.month, k.cate_id, k.qty, k.discount,
         CASE WHEN k.price <= 0 THEN cm.cate_mean ELSE k.price END AS price
  FROM k LEFT JOIN cm ON k.cate_id = cm.cate_id
), r AS (
  SELECT *, CASE WHEN price * qty - discount < 0 THEN 0.0 ELSE price * qty - discount END AS real_price
  FROM p
)
SELECT uid, month, cate_id, qty, price, discount, real_price,
       CASE WHEN qty = 0 THEN NULL ELSE (real_price + discount) / qty END AS per_price,
       1 - CASE WHEN price * qty = 0 THEN NULL ELSE real_price / (price * qty) END AS discount_ratio
FROM r
