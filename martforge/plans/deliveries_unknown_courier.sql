-- Courier ids of the feed that the courier list lacks, with their delivery count.
SELECT courier_id, count(DISTINCT delivery_id) AS deliveries
FROM delivery_feed
WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT id FROM couriers WHERE id IS NOT NULL)
GROUP BY courier_id
