-- uses: outline_centroids
SELECT g.geoid, statefp, aland, awater,
    (SELECT coalesce(sum(p0010001), 0) FROM census_blocks WHERE block_geoid[:12] = g.geoid)::BIGINT AS population,
    centroid_lon, centroid_lat
FROM block_groups g LEFT JOIN outline_centroids USING (geoid)
