-- include: common_sales_staged
, firsts AS (SELECT item_id, min(business_date) AS d FROM staged WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT DISTINCT s.item_id, s.item_name FROM staged s JOIN firsts f ON f.item_id = s.item_id AND f.d = s.business_date
