SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, status, count(*) AS event_count
FROM (
    SELECT status, time_bucket(INTERVAL 30 MINUTE, status_timestamp) - to_minutes(unnest([0, 30])) AS window_start
    FROM (SELECT DISTINCT order_id, status, status_timestamp FROM fact_order_status)
)
GROUP BY window_start, status
