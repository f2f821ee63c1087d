WITH contents AS (
    SELECT order_id, item_name, count(*) OVER (PARTITION BY item_name) AS baskets
    FROM order_lines SEMI JOIN fact_orders USING (order_id)
    GROUP BY order_id, item_name
)
SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b USING (order_id)
WHERE a.item_name < b.item_name
GROUP BY a.item_name, b.item_name, a.baskets, b.baskets
HAVING count(*) >= 5
