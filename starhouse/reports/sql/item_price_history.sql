WITH monthly AS (
    SELECT item_name, order_month, price AS usual_price,
           sum(count(*)) OVER (PARTITION BY item_name, order_month) AS lines
    FROM order_lines JOIN calendar_orders USING (order_id)
    WHERE price > 0
    GROUP BY item_name, order_month, price
    QUALIFY row_number() OVER (PARTITION BY item_name, order_month ORDER BY count(*) DESC, price) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY order_month)
              - row_number() OVER (PARTITION BY item_name, usual_price ORDER BY order_month) AS island
    FROM monthly
)
SELECT item_name, min(order_month) AS first_month, max(order_month) AS last_month, usual_price,
       lag(usual_price) OVER (PARTITION BY item_name ORDER BY min(order_month)) AS previous_price,
       sum(lines)::BIGINT AS line_count
FROM islands
GROUP BY item_name, usual_price, island
