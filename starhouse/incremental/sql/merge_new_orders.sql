SELECT * EXCLUDE (delivered, feed_pos), if(delivered, 'inserted', 'stored') AS origin
FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered, feed_pos) = 1
