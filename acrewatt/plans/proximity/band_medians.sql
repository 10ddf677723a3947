-- uses: population_by_radius
SELECT radius_mi, count(population) AS facilities, count(*) FILTER (population = 0) AS without_residents,
    median(population) AS median_population
FROM (SELECT unnest([1, 3, 5, 10]) AS radius_mi) LEFT JOIN population_by_radius USING (radius_mi)
GROUP BY radius_mi
