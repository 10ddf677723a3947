-- uses: facility_neighbor_pairs
WITH nearest AS (
    SELECT geoid, statefp, n.population,
        coalesce(min(distance_mi) FILTER (status = 'Operating'), 99) AS operating,
        coalesce(min(distance_mi) FILTER (is_emerging), 99) AS emerging
    FROM neighbours n LEFT JOIN facility_neighbor_pairs USING (geoid) LEFT JOIN kept_facilities USING (source_row)
    GROUP BY ALL
)
SELECT statefp, radius_mi, sum(population)::BIGINT AS population,
    sum(if(operating <= radius_mi, population, 0))::BIGINT AS near_operating,
    sum(if(emerging <= radius_mi, population, 0))::BIGINT AS near_emerging,
    sum(if(emerging <= radius_mi AND operating > radius_mi, population, 0))::BIGINT AS newly_exposed
FROM (SELECT *, unnest([1, 3, 5, 10]) AS radius_mi FROM nearest) GROUP BY statefp, radius_mi
