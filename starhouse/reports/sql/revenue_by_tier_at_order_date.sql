SELECT order_month, membership_type, sum(total) AS gross_revenue, count(*) AS total_orders,
       count(DISTINCT member_id) AS members
FROM calendar_orders JOIN tier_periods USING (member_id)
WHERE order_date BETWEEN valid_from AND coalesce(valid_to, order_date)
GROUP BY ALL
