SELECT * FROM timed_orders
