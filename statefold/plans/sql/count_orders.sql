-- Number of stored rows.
SELECT COUNT(*) AS row_count FROM orders_current
