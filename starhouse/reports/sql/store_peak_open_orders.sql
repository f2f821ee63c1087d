WITH steps AS (
    SELECT store_id, unnest([submitted_time, delivered_time]) AS moment, unnest([1, -1]) AS step
    FROM timed_orders WHERE total_minutes > 0
),
timeline AS (
    SELECT store_id, moment, count(*) FILTER (step = 1) AS opened, sum(sum(step)) OVER w AS open_orders,
           date_diff('second', moment, lead(moment) OVER w) AS lasts
    FROM steps GROUP BY store_id, moment WINDOW w AS (PARTITION BY store_id ORDER BY moment)
)
SELECT store_id, sum(opened)::BIGINT AS total_orders, max(open_orders)::BIGINT AS peak_open,
       first(moment ORDER BY open_orders DESC, moment) AS peak_time,
       sum(lasts) FILTER (open_orders > 0) / 60 AS busy_minutes
FROM timeline GROUP BY store_id
