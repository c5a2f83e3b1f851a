-- Good and bad row counts of the basket tables under the reference checks.
WITH checked AS (
  SELECT 'basket_lines' AS table_name,
         l.order_id NOT IN (SELECT order_id FROM basket_orders WHERE order_id IS NOT NULL)
         OR l.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS bad
  FROM basket_lines l
  UNION ALL SELECT 'basket_orders', order_id IS NULL FROM basket_orders
  UNION ALL SELECT 'shop_products', product_id IS NULL
         OR aisle_id IS NULL OR aisle_id NOT IN (SELECT aisle_id FROM aisles WHERE aisle_id IS NOT NULL) FROM shop_products
  UNION ALL SELECT 'aisles', aisle_id IS NULL FROM aisles
), t AS (SELECT DISTINCT table_name FROM checked), s AS (SELECT unnest(['good', 'bad']) AS status)
SELECT t.table_name, s.status,
       CAST((SELECT count(*) FROM checked c WHERE c.table_name = t.table_name
             AND coalesce(c.bad, true) = (s.status = 'bad')) AS BIGINT) AS rows
FROM t, s
