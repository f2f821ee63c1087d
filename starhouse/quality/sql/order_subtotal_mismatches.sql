SELECT order_id, store_id,
       CASE
           WHEN count(item_name) = 0 THEN 'no_lines'
           WHEN subtotal IS NULL OR bool_or(price IS NULL) THEN 'unknown_amount'
           WHEN subtotal <> sum(price) THEN 'differs'
       END AS problem,
       subtotal, count(item_name) AS line_count, sum(price) AS line_sum, subtotal - line_sum AS difference
FROM fact_orders LEFT JOIN order_lines USING (order_id)
GROUP BY order_id, store_id, subtotal
HAVING problem IS NOT NULL
