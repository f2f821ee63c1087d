WITH RECURSIVE visits AS (
    SELECT store_id, member_id, count(*) OVER (PARTITION BY store_id) AS customers
    FROM fact_orders SEMI JOIN dim_members USING (member_id)
    WHERE store_id <> 'NONE'
    GROUP BY store_id, member_id
),
links AS (
    SELECT a.store_id AS a, b.store_id AS b FROM visits AS a JOIN visits AS b USING (member_id)
    GROUP BY a.store_id, b.store_id, a.customers, b.customers
    HAVING 5 * count(*) >= a.customers + b.customers - count(*)
),
reach (store_id, other) AS (
    SELECT store_id, store_id FROM dim_stores WHERE store_id <> 'NONE'
    UNION
    SELECT store_id, b FROM reach JOIN links ON other = a
)
SELECT store_id, min(other) AS area_id, count(*) AS area_stores,
       (SELECT count(*) FROM visits WHERE visits.store_id = reach.store_id) AS customers,
       coalesce(sum(revenue), 0) AS area_revenue
FROM reach LEFT JOIN (SELECT store_id AS other, sum(total) AS revenue FROM fact_orders GROUP BY ALL) USING (other)
GROUP BY store_id
