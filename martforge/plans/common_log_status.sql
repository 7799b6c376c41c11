-- Latest status-log entry per order: greatest dttm, then highest status.
WITH latest AS (
    SELECT order_id, status_id FROM order_status_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dttm DESC, status_id DESC) = 1
)
