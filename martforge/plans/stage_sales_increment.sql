-- include: common_sales_staged
SELECT date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status
FROM staged WHERE business_date = DATE '2022-05-31'
