-- All columns but the address, which an archive stores with its special characters escaped.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), stored AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(page_id IS DISTINCT FROM holder, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM holder, holder, NULL) AS refers_to
FROM stored
