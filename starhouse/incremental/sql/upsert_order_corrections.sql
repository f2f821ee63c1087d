SELECT *, CASE
              WHEN order_id NOT IN (SELECT order_id FROM fact_orders) THEN 'inserted'
              WHEN order_id IN (
                  SELECT order_id FROM (FROM fact_orders EXCEPT SELECT * EXCLUDE (order_month) FROM corrected_orders)
              ) THEN 'updated'
              ELSE 'unchanged'
          END AS change_type
FROM corrected_orders
