SELECT order_id, member_id, order_date, total,
       if(order_date < join_date, 'before_join', 'after_expiry') AS problem,
       if(order_date < join_date, join_date - order_date, order_date - expiration_date)::INT AS days_outside
FROM fact_orders JOIN dim_members USING (member_id)
WHERE order_date NOT BETWEEN join_date AND expiration_date
