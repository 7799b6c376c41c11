-- include: common_sales_staged
, firsts AS (SELECT customer_id, min(business_date) AS d FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.first_name, s.last_name, max(s.city_id) AS city_id
FROM staged s JOIN firsts f ON f.customer_id = s.customer_id AND f.d = s.business_date
GROUP BY s.customer_id, s.first_name, s.last_name
