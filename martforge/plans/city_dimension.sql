-- include: common_sales_staged
, firsts AS (SELECT city_id, min(business_date) AS d FROM staged WHERE city_id IS NOT NULL GROUP BY city_id)
SELECT DISTINCT s.city_id, s.city_name FROM staged s JOIN firsts f ON f.city_id = s.city_id AND f.d = s.business_date
