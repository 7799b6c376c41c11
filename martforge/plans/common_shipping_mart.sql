-- Shipments and agreement terms of the wide log, and each shipment's latest status.
WITH parsed AS (
    SELECT *,
           string_split_regex(shipping_transfer_description, ':+') AS tt,
           string_split_regex(vendor_agreement_description, ':+') AS ag
    FROM shipping_log
), shipments AS (
    SELECT DISTINCT shippingid, vendorid, payment_amount, shipping_plan_datetime,
           tt[1] AS transfer_type, tt[2] AS transfer_model, shipping_transfer_rate,
           shipping_country, shipping_country_base_rate, CAST(ag[1] AS BIGINT) AS agreementid
    FROM parsed
    WHERE tt[1] IS NOT NULL AND tt[2] IS NOT NULL AND shipping_transfer_rate IS NOT NULL
      AND shipping_country IS NOT NULL AND shipping_country_base_rate IS NOT NULL
), terms AS (
    SELECT DISTINCT CAST(ag[1] AS BIGINT) AS agreementid, ag[2] AS agreement_number,
           CAST(ag[3] AS DECIMAL(14,3)) AS agreement_rate, CAST(ag[4] AS DECIMAL(14,3)) AS agreement_commission
    FROM parsed WHERE vendor_agreement_description IS NOT NULL
), ranked AS (
    SELECT shippingid, status, state,
           row_number() OVER (PARTITION BY shippingid ORDER BY state_datetime DESC, id DESC) AS rn
    FROM shipping_log
), times AS (
    SELECT shippingid,
           max(CASE WHEN state = 'booked' THEN state_datetime END) AS s_start,
           max(CASE WHEN state = 'recieved' THEN state_datetime END) AS s_end
    FROM shipping_log
    GROUP BY shippingid
), joined AS (
    SELECT sh.*, te.agreement_rate, te.agreement_commission, r.status, r.state, t.s_start, t.s_end
    FROM shipments sh
    JOIN terms te ON te.agreementid = sh.agreementid
    JOIN times t ON t.shippingid = sh.shippingid
    JOIN ranked r ON r.shippingid = sh.shippingid AND r.rn = 1
), mart AS (
    SELECT shippingid, vendorid, transfer_type, state,
           CAST(trunc(date_diff('microsecond', s_start, s_end) / 86400000000.0) AS INTEGER) AS full_day_at_shipping,
           CAST(CASE WHEN status = 'finished' AND s_end > shipping_plan_datetime THEN 1
                     WHEN status = 'finished' AND s_end <= shipping_plan_datetime THEN 0 END AS INTEGER) AS is_delay,
           CAST(CASE WHEN status = 'finished' THEN 1 ELSE 0 END AS INTEGER) AS is_shipping_finish,
           CAST(CASE WHEN s_end > shipping_plan_datetime
                     THEN trunc(date_diff('microsecond', shipping_plan_datetime, s_end) / 86400000000.0)
                     ELSE 0 END AS INTEGER) AS delay_day_at_shipping,
           payment_amount,
           payment_amount * (shipping_country_base_rate + agreement_rate + shipping_transfer_rate) AS vat,
           payment_amount * agreement_commission AS profit
    FROM joined
)
