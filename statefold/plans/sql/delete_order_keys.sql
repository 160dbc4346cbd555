-- Stored rows left after removing every key of every delete request.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
),
keys AS (SELECT DISTINCT k FROM (SELECT unnest(order_ids) AS k FROM order_deletes) WHERE k IS NOT NULL)
SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status, delivery_date, updated_time FROM stored s WHERE s.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM keys WHERE keys.k = s.order_id)
