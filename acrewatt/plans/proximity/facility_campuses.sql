-- uses: facilities_within_a_mile, facility_neighbor_pairs
WITH RECURSIVE spreading(source_row, origin) AS (
    SELECT source_row, source_row FROM kept_facilities
    UNION
    SELECT other, origin FROM spreading JOIN facilities_within_a_mile ON one = source_row
    WHERE distance_mi <= 0.25 AND origin < other
), members AS (
    SELECT source_row, min(origin) AS campus_row FROM spreading GROUP BY source_row
), reached AS (
    SELECT DISTINCT campus_row, geoid, population
    FROM members JOIN facility_neighbor_pairs USING (source_row) WHERE distance_mi <= 3
)
SELECT campus_row, count(*) AS facilities, count(*) FILTER (is_emerging) AS emerging,
    sum(coalesce(mw_min, 0)) AS reported_mw,
    (SELECT coalesce(sum(population), 0) FROM reached WHERE campus_row = m.campus_row)::BIGINT AS population_within_3mi
FROM members m JOIN kept_facilities USING (source_row) GROUP BY campus_row
