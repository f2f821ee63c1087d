WITH counts (feed, table_name, rows_read, rows_accepted, rows_loaded) AS (
    SELECT 'member_feed', 'dim_members', (SELECT count(*) FROM member_feed), count(*), count(DISTINCT member_id)
        FROM member_rows WHERE NOT delivered
    UNION ALL
    SELECT 'marketing_feed', 'dim_campaigns', (SELECT count(*) FROM marketing_feed),
           count(*), count(DISTINCT campaign_id)
        FROM campaign_rows WHERE feed_pos IS NOT NULL
    UNION ALL
    SELECT 'order_feed', 'fact_orders', (SELECT count(*) FROM order_feed), count(*), count(DISTINCT order_id)
        FROM order_rows WHERE NOT delivered
    UNION ALL
    SELECT 'preference_feed', 'dim_member_preferences', (SELECT count(*) FROM preference_feed), count(*), count(*)
        FROM preference_rows
    UNION ALL
    SELECT 'order_item_feed', 'fact_order_items', (SELECT count(*) FROM order_item_feed), count(*), count(*)
        FROM order_lines
    UNION ALL
    SELECT 'order_status_feed', 'fact_order_status', (SELECT count(*) FROM order_status_feed), count(*), count(*)
        FROM status_rows
)
SELECT feed, table_name, rows_read, rows_read - rows_accepted AS rows_rejected,
       rows_accepted - rows_loaded AS rows_repeated, rows_loaded
FROM counts
