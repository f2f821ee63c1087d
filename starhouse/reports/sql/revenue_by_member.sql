SELECT member_id, member_name, membership_type,
       sum(total) AS gross_revenue, count(*) AS total_orders, sum(total)::DOUBLE / count(*) AS average_order_value
FROM fact_orders JOIN dim_members USING (member_id)
GROUP BY ALL
