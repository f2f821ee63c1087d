WITH sales AS (
    SELECT DISTINCT item_name, order_month, order_date FROM order_lines JOIN calendar_orders USING (order_id)
)
SELECT month_start, item_name, max(order_date) AS last_sold_date,
       date_diff('month', max(order_month), month_start)::INT AS months_unsold
FROM (SELECT DISTINCT order_month AS month_start FROM sales) JOIN sales ON order_month <= month_start
GROUP BY month_start, item_name
HAVING max(order_month) < month_start
