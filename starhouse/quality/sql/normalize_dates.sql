SELECT feed, feed_pos, column_name,
       CASE
           WHEN @text(raw_value) IS NULL THEN 'missing'
           WHEN @date(raw_value) IS NULL THEN 'malformed'
           WHEN raw_value LIKE '%/%' THEN 'day_first'
           ELSE 'iso'
       END AS form,
       @date(raw_value) AS parsed_date, parsed_date::VARCHAR AS iso_text
FROM feed_cells WHERE column_name LIKE '%date'
