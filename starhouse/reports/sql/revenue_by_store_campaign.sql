SELECT store_id, store_name, campaign_id, target_audience,
       campaign_start_date::VARCHAR AS campaign_start, campaign_end_date::VARCHAR AS campaign_end,
       sum(total) AS gross_revenue, count(*) AS total_orders, sum(total)::DOUBLE / count(*) AS average_order_value
FROM fact_orders
JOIN dim_stores USING (store_id)
JOIN (SELECT * EXCLUDE (store_id) FROM dim_campaigns) USING (campaign_id)
GROUP BY ALL
