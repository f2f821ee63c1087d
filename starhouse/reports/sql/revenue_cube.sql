SELECT grouping(store_id) = 0 AS by_store, grouping(campaign_id) = 0 AS by_campaign,
       grouping(membership_type) = 0 AS by_tier, store_id, campaign_id, membership_type,
       sum(total) AS gross_revenue, count(*) AS total_orders, count(DISTINCT known.member_id) AS members,
       sum(total)::DOUBLE / count(*) AS average_order_value
FROM fact_orders LEFT JOIN dim_members AS known ON known.member_id = fact_orders.member_id
GROUP BY CUBE (store_id, campaign_id, membership_type)
HAVING count(*) > 0
