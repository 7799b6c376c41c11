-- include: common_courier_staged
SELECT * FROM payouts
