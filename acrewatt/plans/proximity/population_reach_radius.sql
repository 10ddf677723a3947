-- uses: neighbour_distances
WITH growing AS (
    SELECT source_row, distance_mi, count(*) OVER outward AS n, sum(population) OVER outward AS people
    FROM neighbour_distances WINDOW outward AS (PARTITION BY source_row ORDER BY distance_mi)
    QUALIFY people >= 10000
)
SELECT source_row, min(distance_mi) AS radius_mi, min(n) AS block_groups, min(people)::BIGINT AS population
FROM kept_facilities LEFT JOIN growing USING (source_row) GROUP BY source_row
