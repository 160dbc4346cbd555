-- The whole table after merging the staged batch at the default time.
WITH stored AS (
  SELECT order_id, user_id, product_id, product_name, NULLIF(category, '') AS category, price, quantity,
         order_date, order_status, delivery_date, updated_time
  FROM orders_current
),
batch AS (
  SELECT * FROM order_staging WHERE order_id IS NOT NULL
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_partition, log_offset) AS rn FROM batch) WHERE rn = 1
),
lasts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY log_partition DESC, log_offset DESC) AS rn FROM batch) WHERE rn = 1
),
collapsed AS (
  SELECT f.order_id, f.user_id, f.product_id, f.product_name, NULLIF(f.category, '') AS category, f.price, f.quantity,
         f.order_date, l.order_status, l.delivery_date, f.log_partition, f.log_offset AS first_offset,
         l.log_offset AS last_offset, (SELECT COUNT(*) FROM batch b WHERE b.order_id = f.order_id) AS events
  FROM firsts f JOIN lasts l USING (order_id)
),
merged AS (
  SELECT s.order_id, s.user_id, s.product_id, s.product_name, s.category, s.price, s.quantity, s.order_date,
         CASE WHEN c.order_id IS NULL THEN s.order_status ELSE c.order_status END AS order_status,
         CASE WHEN c.order_id IS NULL THEN s.delivery_date ELSE c.delivery_date END AS delivery_date,
         CASE WHEN c.order_id IS NULL THEN s.updated_time ELSE TIMESTAMPTZ '2026-06-01 00:00:00+00' END AS updated_time
  FROM stored s LEFT JOIN collapsed c ON s.order_id = c.order_id
  UNION ALL
  SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status,
         delivery_date, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS updated_time
  FROM collapsed c WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id = c.order_id)
)
SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status, delivery_date, updated_time FROM merged
