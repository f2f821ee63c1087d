SELECT order_id, campaign_id, total,
       campaign.store_id IS NOT NULL AND campaign.store_id <> fact_orders.store_id AS wrong_store,
       order_date < first_day OR order_date > last_day AS outside_period,
       membership_type IS NULL OR NOT list_contains(tiers, membership_type) AS outside_audience
FROM fact_orders JOIN real_campaigns AS campaign USING (campaign_id) LEFT JOIN dim_members USING (member_id)
WHERE wrong_store OR outside_period OR outside_audience
