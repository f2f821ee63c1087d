SELECT order_id, store_id,
       CASE
           WHEN count(status) = 0 THEN 'no_status'
           WHEN processing_minutes + delivery_minutes IS NULL THEN 'missing_stage'
           WHEN processing_minutes < 0 OR delivery_minutes < 0 THEN 'out_of_order'
           WHEN count(*) FILTER (status IN ('Submitted', 'In Progress', 'Delivered')) > 3 THEN 'repeated_stage'
           WHEN count(DISTINCT status) > 3 THEN 'other_status'
       END AS problem,
       count(status) AS status_rows
FROM timed_orders LEFT JOIN fact_order_status USING (order_id)
GROUP BY order_id, store_id, processing_minutes, delivery_minutes
HAVING problem IS NOT NULL
