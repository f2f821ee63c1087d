SELECT order_date, store_id, membership_type, count(*) AS total_orders, sum(total) AS gross_revenue
FROM fact_orders LEFT JOIN dim_members USING (member_id)
GROUP BY ALL
