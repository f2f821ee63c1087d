SELECT store_id, year, quarter, day_of_week, day_name, is_weekend, count(*) AS total_orders,
       sum(total) AS gross_revenue, calendar_days, sum(total)::DOUBLE / any_value(calendar_days) AS revenue_per_day
FROM calendar_orders
JOIN (SELECT year, quarter, day_of_week, count(*)::INT AS calendar_days FROM dim_dates GROUP BY ALL)
    USING (year, quarter, day_of_week)
GROUP BY ALL
