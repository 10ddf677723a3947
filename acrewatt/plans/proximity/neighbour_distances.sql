-- uses: kept_facilities, neighbours
-- Positions are first brought into range, where the textbook haversine keeps its precision.
WITH wrapped AS (
    SELECT source_row, atan2(sin(radians(lat)), abs(cos(radians(lat)))) AS phi,
        radians(long + if(cos(radians(lat)) < 0, 180, 0)) AS turn
    FROM kept_facilities
)
SELECT source_row, geoid, population,
    2 * 3958.8 * asin(sqrt(least(1, sin((radians(centroid_lat) - phi) / 2) ^ 2
        + cos(phi) * cos(radians(centroid_lat)) * sin((radians(centroid_lon) - turn) / 2) ^ 2))) AS distance_mi
FROM wrapped, neighbours
