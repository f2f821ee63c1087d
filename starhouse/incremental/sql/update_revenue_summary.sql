SELECT order_month, store_id, campaign_id, count(*) AS total_orders, sum(total) AS gross_revenue,
       sum(total)::DOUBLE / count(*) AS average_order_value
FROM corrected_orders
GROUP BY ALL
