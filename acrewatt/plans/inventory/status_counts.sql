-- uses: kept_facilities
SELECT 'status' AS level, status_group, status, count(*) AS facilities, count(DISTINCT state) AS states
FROM kept_facilities GROUP BY status_group, status
UNION ALL
SELECT 'group', status_group, NULL, count(*), count(DISTINCT state) FROM kept_facilities GROUP BY status_group
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT state) FROM kept_facilities
