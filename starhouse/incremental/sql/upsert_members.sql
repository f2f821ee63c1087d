WITH upserted AS (
    SELECT * EXCLUDE (delivered, feed_pos) FROM member_rows
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id ORDER BY if(delivered, feed_pos, NULL) DESC NULLS LAST, feed_pos
    )
)
SELECT *, CASE
              WHEN member_id NOT IN (SELECT member_id FROM dim_members) THEN 'inserted'
              WHEN member_id IN (SELECT member_id FROM (FROM dim_members EXCEPT FROM upserted)) THEN 'updated'
              ELSE 'unchanged'
          END AS change_type
FROM upserted
