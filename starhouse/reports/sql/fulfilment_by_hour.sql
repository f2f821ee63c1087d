SELECT (isodow(submitted_time) - 1)::INT AS day_of_week, hour(submitted_time)::INT AS hour_of_day,
       count(*) AS total_orders, avg(processing_minutes) AS avg_processing_time_minutes,
       avg(delivery_minutes) AS avg_delivery_time_minutes, avg(total_minutes) AS avg_total_time_minutes
FROM completed_orders
GROUP BY ALL
