SELECT order_id, min(status_timestamp) FILTER (status = 'Submitted') AS submitted_time,
       submitted_time + INTERVAL 60 MINUTE AS deadline,
       min(status_timestamp) FILTER (status = 'Delivered') AS delivered_time,
       if(delivered_time IS NULL, 'not_delivered', 'delivered_late') AS alert
FROM fact_order_status
GROUP BY order_id
HAVING deadline < (SELECT max(status_timestamp) FROM fact_order_status)
   AND coalesce(min(status_timestamp) FILTER (status IN ('Delivered', 'Cancelled')) > deadline, true)
