WITH parents (column_name, parent_key) AS (
    SELECT 'member_id', member_id FROM dim_members
    UNION ALL SELECT 'store_id', store_id FROM dim_stores
    UNION ALL SELECT 'campaign_id', campaign_id FROM dim_campaigns
    UNION ALL SELECT 'order_id', order_id FROM fact_orders
)
SELECT table_name, column_name, orphan_value, orphan_rows, min(parent_key) AS suggested_key, count(*) AS candidates
FROM orphan_values JOIN parents USING (column_name)
WHERE ltrim(@folded(orphan_value), '0') = ltrim(@folded(parent_key), '0')
GROUP BY ALL
