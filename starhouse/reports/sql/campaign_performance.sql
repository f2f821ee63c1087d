WITH orders AS (
    SELECT *, join_date IS NOT NULL AS known,
           row_number() OVER (PARTITION BY member_id ORDER BY order_date, order_id) = 1 AS is_first
    FROM fact_orders LEFT JOIN dim_members USING (member_id)
)
SELECT campaign_id, count(order_id) AS total_orders, count(DISTINCT member_id) FILTER (known) AS members,
       coalesce(sum(total), 0) AS gross_revenue, coalesce(sum(subtotal - total), 0) AS discount,
       count(*) FILTER (known AND is_first) AS first_order_members
FROM dim_campaigns LEFT JOIN orders USING (campaign_id)
GROUP BY campaign_id
