-- uses: scored_facilities
SELECT source_row, state, unnest([1, 3, 5, 10]) AS radius_mi,
    unnest([population_within_1mi, population_within_3mi, population_within_5mi, population_within_10mi]) AS population
FROM scored_facilities
