-- include: common_log_status
SELECT o.order_id, o.order_ts, o.user_id, o.bonus_payment, o.payment, o.cost, o.bonus_grant,
       CAST(l.status_id AS INTEGER) AS status
FROM shop_orders o JOIN latest l ON l.order_id = o.order_id
