SELECT dim_dates.*, count(order_id) AS total_orders FROM dim_dates LEFT JOIN fact_orders ON order_date = date_id
GROUP BY ALL
