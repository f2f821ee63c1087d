WITH orders AS (
    FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered, feed_pos) = 1
),
statuses AS (
    SELECT row_number() OVER (ORDER BY late, feed_pos) AS status_id, order_id, status,
           @timestamp(status_timestamp) AS moment
    FROM (SELECT false AS late, * FROM order_status_feed UNION ALL SELECT true, * FROM order_status_delta_feed)
    WHERE @text(order_id) IS NOT NULL AND @text(status) IS NOT NULL AND moment IS NOT NULL
),
fresh AS (
    SELECT order_id, store_id,
           min(moment) FILTER (status = 'Submitted') AS submitted_time,
           min(moment) FILTER (status = 'In Progress') AS in_progress_time,
           min(moment) FILTER (status = 'Delivered') AS delivered_time,
           date_diff('second', submitted_time, in_progress_time) / 60 AS processing_minutes,
           date_diff('second', in_progress_time, delivered_time) / 60 AS delivery_minutes,
           date_diff('second', submitted_time, delivered_time) / 60 AS total_minutes,
           max(status_id) AS last_status_id
    FROM orders LEFT JOIN statuses USING (order_id)
    GROUP BY order_id, store_id
)
SELECT fresh.* EXCLUDE (last_status_id),
       CASE
           WHEN earlier.order_id IS NULL THEN 'inserted'
           WHEN fresh.submitted_time IS DISTINCT FROM earlier.submitted_time
               OR fresh.in_progress_time IS DISTINCT FROM earlier.in_progress_time
               OR fresh.delivered_time IS DISTINCT FROM earlier.delivered_time THEN 'updated'
           ELSE 'unchanged'
       END AS change_type,
       last_status_id
FROM fresh LEFT JOIN timed_orders AS earlier ON fresh.order_id = earlier.order_id
