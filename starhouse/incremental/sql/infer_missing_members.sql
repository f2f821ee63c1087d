WITH upserted AS (
    SELECT * EXCLUDE (delivered, feed_pos) FROM member_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id ORDER BY if(delivered, feed_pos, NULL) DESC NULLS LAST, feed_pos
    )
),
buyers AS (
    SELECT member_id, count(*) AS orders FROM fact_orders WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT * EXCLUDE (orders),
       CASE
           WHEN join_date IS NULL THEN 'inferred'
           WHEN orders > 0 AND member_id NOT IN (SELECT member_id FROM dim_members) THEN 'resolved'
           ELSE 'delivered'
       END AS origin,
       coalesce(orders, 0) AS total_orders
FROM upserted FULL JOIN buyers USING (member_id)
