SELECT order_id, status, status_timestamp, min(status_timestamp) OVER (PARTITION BY order_id) AS first_timestamp,
       count(*) OVER (PARTITION BY order_id) AS status_rows
FROM fact_order_status
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_timestamp DESC, status_id DESC) = 1
