WITH orders AS (
    SELECT order_rows.* FROM order_rows JOIN fit_orders USING (feed_pos) WHERE NOT delivered AND broken_key IS NULL
),
members AS (
    FROM member_rows ANTI JOIN unfit_rows ON feed = 'member_feed' AND feed_pos = position WHERE NOT delivered
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY feed_pos) = 1
),
staying AS (
    SELECT member_id FROM members WHERE expiration_date >= '2024-07-01'
    UNION SELECT member_id FROM orders WHERE order_date >= '2024-07-01' AND member_id IS NOT NULL
),
preferences AS (
    SELECT row_number() OVER (ORDER BY feed_pos) AS preference_id, member_id
    FROM preference_rows ANTI JOIN unfit_rows ON feed = 'preference_feed' AND feed_pos = position
)
SELECT 'dim_members' AS table_name, member_id AS row_key, member_id, NULL AS total FROM staying
UNION ALL
SELECT 'dim_member_preferences', preference_id::VARCHAR, member_id, NULL FROM preferences JOIN staying USING (member_id)
UNION ALL
SELECT 'fact_orders', order_id, staying.member_id, total FROM orders LEFT JOIN staying USING (member_id)
