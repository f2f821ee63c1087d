WITH durations AS (
    SELECT store_id, phase, count(*) AS n, list(duration ORDER BY duration) AS sorted
    FROM completed_orders
    UNPIVOT (
        duration FOR phase IN (processing_minutes AS processing, delivery_minutes AS delivery, total_minutes AS total)
    )
    GROUP BY store_id, phase
)
SELECT store_id, phase, n AS total_orders, sorted[(50 * n + 99) // 100] AS p50_minutes,
       sorted[(90 * n + 99) // 100] AS p90_minutes, sorted[(99 * n + 99) // 100] AS p99_minutes,
       sorted[n] AS max_minutes
FROM durations
