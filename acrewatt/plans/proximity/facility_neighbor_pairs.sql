-- uses: neighbour_distances
SELECT source_row, geoid, distance_mi, [r FOR r IN [1, 3, 5, 10] IF r >= distance_mi][1] AS band_mi, population
FROM neighbour_distances WHERE distance_mi <= 10
