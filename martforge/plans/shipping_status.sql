-- Per shipment: latest status and state (greatest time, then greatest row id),
-- last booking time and last receipt time.
WITH ranked AS (
    SELECT shippingid, status, state,
           row_number() OVER (PARTITION BY shippingid ORDER BY state_datetime DESC, id DESC) AS rn
    FROM shipping_log
), times AS (
    SELECT shippingid,
           max(CASE WHEN state = 'booked' THEN state_datetime END) AS shipping_start_fact_datetime,
           max(CASE WHEN state = 'recieved' THEN state_datetime END) AS shipping_end_fact_datetime
    FROM shipping_log
    GROUP BY shippingid
)
SELECT t.shippingid, r.status, r.state, t.shipping_start_fact_datetime, t.shipping_end_fact_datetime
FROM times t JOIN ranked r ON r.shippingid = t.shippingid AND r.rn = 1
