-- Detail-layer couriers without their surrogate ids, whose values are open.
SELECT id AS courier_id, name
FROM (SELECT DISTINCT ON (id) id, name FROM couriers WHERE id IS NOT NULL)
