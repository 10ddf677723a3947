-- uses: facility_neighbor_pairs
WITH sums AS (
    SELECT source_row,
        coalesce(sum(population) FILTER (distance_mi <= 1), 0)::BIGINT AS population_within_1mi,
        coalesce(sum(population) FILTER (distance_mi <= 3), 0)::BIGINT AS population_within_3mi,
        coalesce(sum(population) FILTER (distance_mi <= 5), 0)::BIGINT AS population_within_5mi,
        coalesce(sum(population), 0)::BIGINT AS population_within_10mi,
        count(geoid) AS block_groups_within_10mi
    FROM kept_facilities LEFT JOIN facility_neighbor_pairs USING (source_row) GROUP BY source_row
)
SELECT * FROM kept_facilities JOIN sums USING (source_row)
