WITH monthly AS (
    SELECT order_month, store_id, coalesce(sum(total), 0) AS revenue FROM calendar_orders GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY order_month ORDER BY revenue DESC))::INT AS revenue_rank,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)::DOUBLE AS revenue_share,
       (SELECT revenue FROM monthly WHERE store_id = own.store_id AND order_month = own.order_month - INTERVAL 1 MONTH)
           AS revenue_month_before,
       (SELECT revenue FROM monthly WHERE store_id = own.store_id AND order_month = own.order_month - INTERVAL 1 YEAR)
           AS revenue_year_before
FROM monthly AS own
