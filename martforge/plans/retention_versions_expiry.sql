WITH ordered AS (
    SELECT version_id, mart_id, lead(published_at) OVER (PARTITION BY mart_id ORDER BY published_at, version_id) AS superseded_at
    FROM retention_versions WHERE published_at IS NOT NULL
)
SELECT o.version_id, o.mart_id, o.superseded_at,
       greatest(o.superseded_at, (SELECT max(ended_at) FROM retention_reads r WHERE r.version_id = o.version_id)) AS removable_from
FROM ordered o
WHERE superseded_at IS NOT NULL
  AND o.version_id NOT IN (SELECT version_id FROM retention_reads WHERE version_id IS NOT NULL AND ended_at IS NULL)
