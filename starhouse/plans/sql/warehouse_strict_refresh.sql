WITH violations AS (
    SELECT (SELECT count(*) FROM unfit_values) AS domain_violations,
           (SELECT count(*) FROM member_feed
            WHERE @text(member_id) IS NULL AND @date(join_date) IS NOT NULL AND @date(expiration_date) IS NOT NULL)
           + (SELECT count(*) FROM marketing_feed
              WHERE @text(campaign_id) IS NULL
                AND @date(campaign_start_date) IS NOT NULL AND @date(campaign_end_date) IS NOT NULL)
           + (SELECT count(*) FROM order_feed WHERE @text(order_id) IS NULL AND @date(order_date) IS NOT NULL)
               AS missing_keys,
           (SELECT coalesce(sum(orphan_rows), 0)::BIGINT FROM orphan_values) AS broken_references
),
all_rows AS (
    SELECT 1 FROM dim_dates UNION ALL SELECT 1 FROM dim_stores UNION ALL SELECT 1 FROM dim_members
    UNION ALL SELECT 1 FROM dim_campaigns UNION ALL SELECT 1 FROM dim_items
    UNION ALL SELECT 1 FROM dim_member_preferences UNION ALL SELECT 1 FROM fact_orders
    UNION ALL SELECT 1 FROM fact_order_items UNION ALL SELECT 1 FROM fact_order_status
)
SELECT *, domain_violations + missing_keys + broken_references = 0 AS published,
       if(published, (SELECT count(*) FROM all_rows), (SELECT count(*) + 2 FROM dim_dates)) AS rows_stored
FROM violations
