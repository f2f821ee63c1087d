WITH cohorts AS (
    SELECT member_id, date_trunc('month', join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_members
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
       count(DISTINCT member_id) AS ordering_members, ordering_members / cohort_size AS retention,
       coalesce(sum(total), 0) AS revenue
FROM cohorts JOIN calendar_orders USING (member_id)
WHERE order_month >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
