-- Logged orders missing from the order store, with their number of log rows.
SELECT l.order_id, count(*) AS log_rows FROM order_status_log l
WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
GROUP BY l.order_id
