-- The four standard reports in Spark SQL. The nine tables are available under their names.

-- name: report_days
CREATE OR REPLACE TEMPORARY VIEW report_days AS
SELECT date_id AS order_date, year, month, rpad(month_name, 9) AS month_name
FROM dim_dates;

-- name: revenue_by_store_campaign
WITH takings AS (
    SELECT store_id, campaign_id, sum(total) AS gross_revenue, count(*) AS total_orders
    FROM fact_orders
    GROUP BY ALL
)
SELECT store_id, store_name, campaign_id, target_audience,
       string(campaign_start_date) AS campaign_start, string(campaign_end_date) AS campaign_end,
       gross_revenue, total_orders, double(gross_revenue) / total_orders AS average_order_value
FROM takings
JOIN dim_stores USING (store_id)
JOIN (SELECT * EXCEPT (store_id) FROM dim_campaigns) USING (campaign_id)
ORDER BY store_id, gross_revenue DESC NULLS FIRST, campaign_id;

-- name: monthly_spender_extremes
WITH spending AS (
    SELECT year, month, month_name, member_id, sum(total) AS total_spent
    FROM fact_orders JOIN report_days USING (order_date)
    GROUP BY ALL
),
spenders AS (
    SELECT spending.*, member_name, membership_type FROM spending JOIN dim_members USING (member_id)
),
bounds AS (
    SELECT year, month,
           IF(count(total_spent) = count(*), max(total_spent), NULL) AS `Highest Spender`,
           min(total_spent) AS `Lowest Spender`
    FROM spenders
    GROUP BY ALL
)
SELECT year, month, month_name, spending_category, member_id, member_name, membership_type, total_spent
FROM spenders
JOIN (
    SELECT * FROM bounds
    UNPIVOT INCLUDE NULLS (amount FOR spending_category IN (`Highest Spender`, `Lowest Spender`))
) USING (year, month)
WHERE total_spent <=> amount
ORDER BY year, month, spending_category, member_id;

-- name: monthly_item_popularity
WITH sales AS (
    SELECT year, month, month_name, item_id, count(*) AS order_count, sum(price) AS total_revenue
    FROM fact_order_items JOIN fact_orders USING (order_id) JOIN report_days USING (order_date)
    GROUP BY ALL
),
-- Only a month's distinct counts are ranked, however many items tie on one of them.
counts AS (
    SELECT year, month, order_count, count(*) AS items FROM sales GROUP BY ALL
),
places AS (
    SELECT year, month, order_count, popularity_category,
           int(sum(items) OVER (PARTITION BY year, month, sign ORDER BY sign * order_count) - items + 1) AS rank
    FROM counts
    LATERAL VIEW stack(2, 'Most Popular', -1, 'Least Popular', 1) AS popularity_category, sign
)
SELECT year, month, month_name, popularity_category, rank, item_name, order_count, total_revenue
FROM sales JOIN places USING (year, month, order_count) JOIN dim_items USING (item_id)
WHERE rank <= 2
ORDER BY year, month, popularity_category, rank, item_name;

-- name: store_fulfilment_times
WITH milestones AS (
    SELECT * FROM (SELECT order_id, status, status_timestamp FROM fact_order_status)
    PIVOT (min(status_timestamp) FOR status IN ('Submitted' AS placed, 'In Progress' AS begun, 'Delivered' AS done))
),
means AS (
    SELECT store_id,
           avg(bigint(begun - placed)) / 60 AS avg_processing_time_minutes,
           avg(bigint(done - begun)) / 60 AS avg_delivery_time_minutes,
           avg(bigint(done - placed)) / 60 AS avg_total_time_minutes,
           count(*) AS total_orders
    FROM milestones JOIN fact_orders USING (order_id)
    WHERE placed IS NOT NULL AND begun IS NOT NULL AND done IS NOT NULL
    GROUP BY store_id
)
SELECT *
FROM (SELECT store_id, store_name FROM dim_stores) JOIN means USING (store_id)
ORDER BY avg_total_time_minutes, store_id;
