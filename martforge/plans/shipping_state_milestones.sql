-- One row per shipment with the latest time of each state.
SELECT shippingid,
       max(CASE WHEN state = 'booked' THEN state_datetime END) AS booked,
       max(CASE WHEN state = 'fulfillment' THEN state_datetime END) AS fulfillment,
       max(CASE WHEN state = 'queued' THEN state_datetime END) AS queued,
       max(CASE WHEN state = 'transition' THEN state_datetime END) AS transition,
       max(CASE WHEN state = 'pending' THEN state_datetime END) AS pending,
       max(CASE WHEN state = 'recieved' THEN state_datetime END) AS recieved,
       max(CASE WHEN state = 'returned' THEN state_datetime END) AS returned
FROM shipping_log GROUP BY shippingid
