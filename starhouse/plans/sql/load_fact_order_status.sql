SELECT * FROM fact_order_status
