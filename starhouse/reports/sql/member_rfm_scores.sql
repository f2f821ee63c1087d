WITH measures AS (
    SELECT member_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(total), 0) AS monetary
    FROM calendar_orders JOIN dim_members USING (member_id)
    GROUP BY member_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures
