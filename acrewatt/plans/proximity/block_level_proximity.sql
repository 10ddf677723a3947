-- uses: blocks_near_facilities, population_by_radius
SELECT source_row, radius_mi, coalesce(sum(p0010001) FILTER (distance_mi <= radius_mi), 0)::BIGINT AS block_population,
    population AS centroid_population, population - block_population AS overcount
FROM population_by_radius LEFT JOIN blocks_near_facilities USING (source_row)
WHERE radius_mi <= 3 GROUP BY source_row, radius_mi, population
