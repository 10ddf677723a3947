-- uses: neighbour_distances
WITH nearest AS (
    SELECT geoid,
        unnest(min({'closeness': round(distance_mi, 9), 'source_row': source_row, 'distance_mi': distance_mi}))
    FROM neighbour_distances JOIN kept_facilities USING (source_row) WHERE status = 'Operating' GROUP BY geoid
)
SELECT geoid, population, source_row, facility_name, distance_mi
FROM neighbours LEFT JOIN nearest USING (geoid) LEFT JOIN kept_facilities USING (source_row)
