SELECT campaign.campaign_id, campaign.store_id, (last_day - first_day + 1)::INT AS period_days,
       count(*) FILTER (order_date >= first_day) AS orders_during,
       coalesce(sum(total) FILTER (order_date >= first_day), 0) AS revenue_during,
       count(*) FILTER (order_date < first_day) AS orders_before,
       coalesce(sum(total) FILTER (order_date < first_day), 0) AS revenue_before,
       CASE WHEN revenue_before > 0 THEN revenue_during::DOUBLE / revenue_before::DOUBLE END AS revenue_ratio
FROM real_campaigns AS campaign
LEFT JOIN calendar_orders AS sold
    ON sold.store_id = campaign.store_id AND order_date <= last_day
    AND first_day - order_date <= last_day - first_day + 1
WHERE campaign.store_id IS NOT NULL AND first_day <= last_day
GROUP BY campaign.campaign_id, campaign.store_id, period_days
