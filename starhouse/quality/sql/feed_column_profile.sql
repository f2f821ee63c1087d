WITH declared (feed, column_name) AS (
    SELECT 'member_feed', column_name FROM (DESCRIBE member_feed)
    UNION ALL SELECT 'preference_feed', column_name FROM (DESCRIBE preference_feed)
    UNION ALL SELECT 'marketing_feed', column_name FROM (DESCRIBE marketing_feed)
    UNION ALL SELECT 'order_feed', column_name FROM (DESCRIBE order_feed)
    UNION ALL SELECT 'order_item_feed', column_name FROM (DESCRIBE order_item_feed)
    UNION ALL SELECT 'order_status_feed', column_name FROM (DESCRIBE order_status_feed)
),
counts AS (
    SELECT feed, column_name, @text(raw_value) AS present, count(*) AS n FROM feed_cells GROUP BY ALL
)
SELECT feed, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (present IS NULL), 0)::BIGINT AS missing_count,
       count(present) AS distinct_count,
       max(length(present))::INT AS max_length,
       first(present ORDER BY n DESC, present) FILTER (present IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (present IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN counts USING (feed, column_name)
WHERE column_name <> 'feed_pos'
GROUP BY feed, column_name
