WITH weighed AS (
    SELECT *, (abs(total) * 100)::HUGEINT AS paid,
           if(bool_or(price > 0) OVER (PARTITION BY order_id), greatest(price * 100, 0), 1)::HUGEINT AS weight
    FROM fact_order_items JOIN fact_orders USING (order_id) JOIN dim_items USING (item_id)
),
shares AS (
    SELECT *, paid * weight // sum(weight) OVER w AS share, paid * weight % sum(weight) OVER w AS lost
    FROM weighed WINDOW w AS (PARTITION BY order_id)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id) AS place,
           paid - sum(share) OVER (PARTITION BY order_id) AS spare
    FROM shares
)
SELECT order_item_id, order_id, item_name, price,
       ((sign(total) * (share + (place <= spare)::INT))::BIGINT * 0.01)::DECIMAL(10, 2) AS net_amount
FROM placed
