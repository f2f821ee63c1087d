SELECT preference_description, count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (order_id IS NOT NULL) AS ordering_members,
       count(order_id) AS total_orders, coalesce(sum(total), 0) AS gross_revenue
FROM (SELECT DISTINCT member_id, preference_description FROM dim_member_preferences)
JOIN dim_members USING (member_id)
LEFT JOIN fact_orders USING (member_id)
GROUP BY ALL
