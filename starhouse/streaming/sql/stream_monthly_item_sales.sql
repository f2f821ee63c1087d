SELECT year, month, item_name, count(*) AS order_count, sum(price) AS total_revenue,
       (rank() OVER (PARTITION BY year, month ORDER BY count(*) DESC))::INT AS popularity_rank
FROM order_lines JOIN calendar_orders USING (order_id)
GROUP BY year, month, item_name
