-- Status-log rows that occur more than once, with their number of copies.
SELECT order_id, status_id, dttm, count(*) AS copies FROM order_status_log GROUP BY ALL HAVING count(*) > 1
