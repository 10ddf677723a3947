-- uses: facilities_within_a_mile
WITH RECURSIVE density AS (
    SELECT one AS source_row, count(*) AS nearby FROM facilities_within_a_mile GROUP BY one
), spreading(core, origin) AS (
    SELECT source_row, source_row FROM density WHERE nearby >= 10
    UNION
    SELECT other, origin FROM spreading JOIN facilities_within_a_mile ON one = core JOIN density ON source_row = other
    WHERE nearby >= 10 AND origin < other
), cores AS (
    SELECT core, min(origin) AS origin FROM spreading GROUP BY core
)
SELECT source_row, nearby, CASE WHEN nearby >= 10 THEN 'core' WHEN count(core) > 0 THEN 'border'
    ELSE 'noise' END AS kind,
    min(origin) AS hotspot_row
FROM density JOIN facilities_within_a_mile ON one = source_row LEFT JOIN cores ON core = other
GROUP BY source_row, nearby
