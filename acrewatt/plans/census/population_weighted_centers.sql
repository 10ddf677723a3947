-- uses: populated_groups
WITH pulls AS (
    SELECT block_geoid[:12] AS geoid, sum(p0010001) AS placed,
        sum(p0010001 * cos(radians(intptlat)) * cos(radians(intptlon))) AS x,
        sum(p0010001 * cos(radians(intptlat)) * sin(radians(intptlon))) AS y,
        sum(p0010001 * sin(radians(intptlat))) AS z
    FROM census_blocks WHERE p0010001 > 0 AND intptlat IS NOT NULL AND intptlon IS NOT NULL GROUP BY 1
)
SELECT geoid, coalesce(placed, 0)::BIGINT AS placed_population,
    degrees(atan2(z, sqrt(x * x + y * y))) AS center_lat, degrees(atan2(y, x)) AS center_lon,
    2 * 3958.8 * asin(sqrt(sin(radians(centroid_lat - center_lat) / 2) ^ 2 + cos(radians(center_lat))
        * cos(radians(centroid_lat)) * sin(radians(centroid_lon - center_lon) / 2) ^ 2)) AS offset_mi
FROM populated_groups LEFT JOIN pulls USING (geoid)
