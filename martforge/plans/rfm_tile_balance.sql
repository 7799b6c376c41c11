-- Users per RFM metric and score, and whether each metric's tiles differ by at most one.
WITH seg AS (
-- include: rfm_segments
), pairs AS (
    SELECT 'recency' AS metric, recency AS score FROM seg
    UNION ALL SELECT 'frequency', frequency FROM seg
    UNION ALL SELECT 'monetary_value', monetary_value FROM seg
), counts AS (
    SELECT metric, CAST(score AS INTEGER) AS score, count(*) AS users FROM pairs GROUP BY ALL
)
SELECT metric, score, users,
       (max(users) OVER (PARTITION BY metric) - min(users) OVER (PARTITION BY metric)) <= 1 AS balanced
FROM counts
