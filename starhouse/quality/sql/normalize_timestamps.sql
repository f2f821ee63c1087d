SELECT feed_pos,
       CASE
           WHEN @text(status_timestamp) IS NULL THEN 'missing'
           WHEN @timestamp(status_timestamp) IS NULL THEN 'malformed'
           WHEN status_timestamp LIKE '%:%' THEN 'date_time'
           ELSE 'date_only'
       END AS form,
       @timestamp(status_timestamp) AS parsed_timestamp, parsed_timestamp::VARCHAR AS iso_text
FROM order_status_feed
