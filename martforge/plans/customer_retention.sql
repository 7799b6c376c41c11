-- include: common_sales_staged
, groups AS (
    SELECT item_id, customer_id, status,
           CASE WHEN sale_date BETWEEN DATE '2022-05-31' - INTERVAL 6 DAY AND DATE '2022-05-31'
                THEN weekofyear(sale_date) END AS period_id,
           count(*) AS n, sum(payment_amount) AS amount
    FROM facts GROUP BY ALL
)
SELECT CAST(sum(CASE WHEN n = 1 THEN 1 END) AS INTEGER) AS new_customers_count,
       CAST(count(*) FILTER (WHERE n > 1) AS INTEGER) AS returning_customers_count,
       CAST(count(*) FILTER (WHERE status = 'refunded') AS INTEGER) AS refunded_customer_count,
       'weekly' AS period_name, CAST(period_id AS INTEGER) AS period_id, item_id,
       CAST(round(sum(CASE WHEN n = 1 THEN amount END), 0) AS BIGINT) AS new_customers_revenue,
       CAST(round(coalesce(sum(CASE WHEN n > 1 THEN amount END), 0), 0) AS BIGINT) AS returning_customers_revenue,
       CAST(coalesce(sum(CASE WHEN status = 'refunded' THEN n END), 0) AS INTEGER) AS customers_refunded
FROM groups GROUP BY period_id, item_id
