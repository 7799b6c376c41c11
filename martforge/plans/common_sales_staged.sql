-- Staged sales: one row per export id, id dropped, missing status 'shipped', business date.
WITH staged AS (
    SELECT date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
           quantity, payment_amount, coalesce(status, 'shipped') AS status,
           CAST(date_time AS DATE) AS business_date
    FROM (SELECT DISTINCT ON (id) * FROM user_order_log)
), facts AS (
    SELECT CAST(strftime(business_date, '%Y%m%d') AS INTEGER) AS date_id, business_date AS sale_date,
           item_id, customer_id, city_id, quantity,
           CAST(CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS DECIMAL(14,2))
               AS payment_amount, status
    FROM staged
)
