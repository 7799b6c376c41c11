-- Staged couriers: one row per non-null id.
SELECT DISTINCT ON (id) id, name FROM couriers WHERE id IS NOT NULL
