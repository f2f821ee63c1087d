WITH spending AS (
    SELECT member_id, count(*) AS orders, sum(total) AS spent,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM fact_orders GROUP BY member_id
),
stores AS (
    SELECT member_id, store_id AS favourite_store FROM fact_orders WHERE store_id <> 'NONE'
    GROUP BY member_id, store_id
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, store_id) = 1
),
items AS (
    SELECT member_id, item_name AS favourite_item FROM fact_orders JOIN order_lines USING (order_id)
    GROUP BY member_id, item_name
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, item_name) = 1
),
wishes AS (
    SELECT member_id, list_sort(list(DISTINCT preference_description)) AS texts
    FROM dim_member_preferences GROUP BY member_id
)
SELECT member_id, membership_type, coalesce(texts, []) AS preferences, coalesce(orders, 0) AS total_orders,
       coalesce(spent, 0) AS total_spent, first_order_date, last_order_date, favourite_store, favourite_item
FROM dim_members
LEFT JOIN spending USING (member_id) LEFT JOIN stores USING (member_id)
LEFT JOIN items USING (member_id) LEFT JOIN wishes USING (member_id)
