-- Orders breaking the order store's rules, one row per order and rule.
SELECT order_id, 'cost_sum' AS rule FROM shop_orders WHERE cost <> payment + bonus_payment
UNION ALL SELECT order_id, 'non_negative' FROM shop_orders
    WHERE NOT (cost >= 0 AND payment >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0)
UNION ALL SELECT order_id, 'status_known' FROM shop_orders WHERE status NOT IN (1, 2, 3, 4, 5)
UNION ALL SELECT order_id, 'not_null' FROM shop_orders
    WHERE order_id IS NULL OR order_ts IS NULL OR user_id IS NULL OR bonus_payment IS NULL OR payment IS NULL
       OR cost IS NULL OR bonus_grant IS NULL OR status IS NULL
