SELECT order_item_id, order_id, item_name, price, order_date, year, month, day_name, is_weekend,
       store_id, store_name, member_id, membership_type, campaign_id, target_audience
FROM fact_order_items
JOIN dim_items USING (item_id)
JOIN calendar_orders USING (order_id)
JOIN dim_stores USING (store_id)
LEFT JOIN dim_members USING (member_id)
LEFT JOIN (SELECT campaign_id, target_audience FROM dim_campaigns) USING (campaign_id)
