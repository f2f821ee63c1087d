SELECT year, month, rpad(month_name, 9, ' ') AS month_name, popularity_category,
       (rank() OVER (PARTITION BY year, month, sign ORDER BY sign * count(*)))::INT AS rank,
       item_name, count(*) AS order_count, sum(price) AS total_revenue
FROM (
    SELECT *, unnest(['Most Popular', 'Least Popular']) AS popularity_category, unnest([-1, 1]) AS sign
    FROM order_lines JOIN calendar_orders USING (order_id)
)
GROUP BY year, month, month_name, popularity_category, sign, item_name
QUALIFY rank <= 2
