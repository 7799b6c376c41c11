-- include: common_shipping_mart
SELECT shippingid, vendorid, transfer_type, full_day_at_shipping, is_delay, is_shipping_finish,
       delay_day_at_shipping, payment_amount, vat, profit
FROM mart
