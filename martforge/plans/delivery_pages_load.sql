WITH pages AS (
    SELECT page_id, unnest(CAST(body AS JSON[])) AS d, generate_subscripts(CAST(body AS JSON[]), 1) AS place
    FROM (SELECT * FROM delivery_pages WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE FALSE END)
)
SELECT d ->> 'order_id' AS order_id, TRY_CAST(d ->> 'order_ts' AS TIMESTAMP) AS order_ts, d ->> 'delivery_id' AS delivery_id,
       d ->> 'courier_id' AS courier_id, d ->> 'address' AS address, TRY_CAST(d ->> 'delivery_ts' AS TIMESTAMP) AS delivery_ts,
       TRY_CAST(d ->> 'rate' AS INTEGER) AS rate, TRY_CAST(d ->> 'sum' AS INTEGER) AS sum, TRY_CAST(d ->> 'tip_sum' AS INTEGER) AS tip_sum
FROM pages WHERE d ->> 'order_id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d ->> 'order_id' ORDER BY page_id, place) = 1
