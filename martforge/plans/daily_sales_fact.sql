-- include: common_sales_staged
SELECT * FROM facts
