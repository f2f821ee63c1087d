WITH days AS (
    SELECT store_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date_id
    FROM calendar_orders GROUP BY store_id
),
daily AS (
    SELECT store_id, date_id, count(order_id) AS total_orders, coalesce(sum(total), 0) AS revenue
    FROM days LEFT JOIN calendar_orders USING (store_id, date_id) GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY store_id ORDER BY date_id RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7_days,
       sum(revenue) OVER (PARTITION BY store_id, year(date_id) ORDER BY date_id) AS revenue_year_to_date
FROM daily
