WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first FROM payloads)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha256(payload) AS payload_digest,
       CASE WHEN strlen(payload) >= 100 AND first <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN strlen(payload) >= 100 AND first <> page_id THEN first END AS refers_to,
       TRUE AS intact
FROM firsts
