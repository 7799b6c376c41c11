-- include: common_shipping_mart
SELECT vendorid, count(*) AS shipments,
       count(*) FILTER (WHERE is_delay = 1) / count(*) AS late_share,
       count(*) FILTER (WHERE is_shipping_finish = 0) / count(*) AS undelivered_share,
       count(*) FILTER (WHERE state = 'returned') / count(*) AS returned_share
FROM mart GROUP BY vendorid
