WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, item_name, count(DISTINCT order_id) OVER () AS baskets
    FROM order_lines SEMI JOIN fact_orders USING (order_id)
),
occurrences (order_id, item_names, baskets) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(item_names, item_name), baskets
    FROM occurrences JOIN contents USING (order_id, baskets)
    WHERE item_name > coalesce(item_names[-1], '')
    QUALIFY count(*) OVER (PARTITION BY item_names, item_name) >= greatest(5, baskets / 200)
)
SELECT item_names, len(item_names)::INT AS set_size, count(*) AS order_count, count(*) / baskets AS support
FROM occurrences
WHERE len(item_names) > 0
GROUP BY item_names, baskets
