SELECT store_id, popularity_category,
       (rank() OVER (PARTITION BY store_id, sign ORDER BY sign * count(*)))::INT AS rank,
       item_name, count(*) AS order_count, sum(price) AS total_revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id, sign) AS line_share
FROM (
    SELECT *, unnest(['Most Popular', 'Least Popular']) AS popularity_category, unnest([-1, 1]) AS sign
    FROM order_lines JOIN fact_orders USING (order_id)
)
GROUP BY store_id, popularity_category, sign, item_name
QUALIFY rank <= 2
