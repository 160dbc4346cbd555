-- Stored rows per spot check, matched on order id and product name.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
)
SELECT c.check_id, s.order_id, s.user_id, s.product_id, s.product_name, s.category, s.price, s.quantity, s.order_date, s.order_status, s.delivery_date, s.updated_time FROM order_checks c
JOIN stored s ON s.order_id = c.order_id AND s.product_name = c.product_name
