-- Stored rows per delete request whose key is in its list.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
),
keys AS (SELECT DISTINCT request_id, k AS order_id FROM (SELECT request_id, unnest(order_ids) AS k FROM order_deletes) WHERE k IS NOT NULL)
SELECT k.request_id, s.order_id, s.user_id, s.product_id, s.product_name, s.category, s.price, s.quantity, s.order_date, s.order_status, s.delivery_date, s.updated_time FROM keys k JOIN stored s ON s.order_id = k.order_id
