WITH named AS (
    FROM (SELECT false AS appended, * FROM order_item_feed UNION ALL SELECT true, * FROM order_item_delta_feed)
    WHERE @text(item_name) IS NOT NULL
),
items AS (
    SELECT item_name, row_number() OVER (ORDER BY min((appended, feed_pos))) AS item_id FROM named GROUP BY item_name
)
SELECT row_number() OVER (ORDER BY appended, feed_pos) AS order_item_id, order_id, item_id, item_name,
       @money(price) AS price, appended
FROM named JOIN items USING (item_name)
WHERE @text(order_id) IS NOT NULL
