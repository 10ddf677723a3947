-- uses: facility_neighbor_pairs
WITH active AS (
    SELECT geoid, distance_mi, is_emerging, mw_min
    FROM facility_neighbor_pairs JOIN kept_facilities USING (source_row) WHERE status_group <> 'other'
)
SELECT geoid, population,
    count(*) FILTER (distance_mi <= 1) AS facilities_within_1mi,
    count(*) FILTER (distance_mi <= 3) AS facilities_within_3mi,
    count(*) FILTER (distance_mi <= 5) AS facilities_within_5mi,
    count(distance_mi) AS facilities_within_10mi,
    count(*) FILTER (distance_mi <= 3 AND is_emerging) AS emerging_within_3mi,
    coalesce(sum(mw_min) FILTER (distance_mi <= 3), 0) AS mw_within_3mi
FROM neighbours LEFT JOIN active USING (geoid) GROUP BY geoid, population
