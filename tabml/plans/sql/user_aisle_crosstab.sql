WITH joined AS (
    SELECT user_id, aisle FROM basket_lines JOIN shop_products USING (product_id)
    JOIN basket_orders USING (order_id) JOIN aisles USING (aisle_id)
), cells AS (
    SELECT u.user_id, a.aisle, count(j.aisle) AS n
    FROM (SELECT DISTINCT user_id FROM joined) u CROSS JOIN (SELECT DISTINCT aisle FROM joined) a
    LEFT JOIN joined j ON j.user_id = u.user_id AND j.aisle = a.aisle
    GROUP BY ALL
)
SELECT user_id, list(n ORDER BY aisle) AS counts FROM cells GROUP BY user_id
