-- The staged batch collapsed to one change per key.
WITH batch AS (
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
)
SELECT order_id, user_id, product_id, product_name, category, price, quantity, order_date, order_status,
       delivery_date, log_partition, first_offset, last_offset, events::BIGINT AS events
FROM collapsed
