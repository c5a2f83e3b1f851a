-- Joined order lines per shopper and aisle name.
SELECT o.user_id, a.aisle, CAST(count(*) AS BIGINT) AS n
FROM basket_lines l
JOIN shop_products p ON l.product_id = p.product_id
JOIN basket_orders o ON l.order_id = o.order_id
JOIN aisles a ON p.aisle_id = a.aisle_id
GROUP BY o.user_id, a.aisle
