WITH moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status,
           date_diff('second', status_timestamp, lead(status_timestamp) OVER w) / 60 AS duration
    FROM fact_order_status SEMI JOIN fact_orders USING (order_id)
    GROUP BY order_id, status, status_timestamp
    WINDOW w AS (PARTITION BY order_id ORDER BY status_timestamp, min(status_id))
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(duration) AS avg_minutes, max(duration) AS max_minutes
FROM moves WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
