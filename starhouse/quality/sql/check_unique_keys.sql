SELECT feed, key_value, count(*) AS row_count, count(DISTINCT others) AS variants,
       min(feed_pos) AS first_pos, max(feed_pos) AS last_pos
FROM (
    SELECT 'member_feed' AS feed, feed_pos, @text(member_id) AS key_value,
           [member_name, membership_type, join_date, expiration_date] AS others
    FROM member_feed
    UNION ALL
    SELECT 'marketing_feed', feed_pos, @text(campaign_id),
           [target_audience, store_id, campaign_start_date, campaign_end_date]
    FROM marketing_feed
    UNION ALL
    SELECT 'order_feed', feed_pos, @text(order_id), [member_id, store_id, campaign_id, order_date, subtotal, total]
    FROM order_feed
)
GROUP BY feed, key_value
HAVING key_value IS NULL OR row_count > 1
