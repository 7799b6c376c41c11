-- include: common_sales_staged
SELECT * FROM facts WHERE sale_date = DATE '2022-05-31'
