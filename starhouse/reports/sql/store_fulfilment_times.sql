SELECT store_id, store_name, avg(processing_minutes) AS avg_processing_time_minutes,
       avg(delivery_minutes) AS avg_delivery_time_minutes, avg(total_minutes) AS avg_total_time_minutes,
       count(*) AS total_orders
FROM completed_orders JOIN dim_stores USING (store_id)
GROUP BY ALL
