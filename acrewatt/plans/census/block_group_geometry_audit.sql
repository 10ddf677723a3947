-- uses: points_in_groups
WITH counts AS (
    SELECT g.geoid, aland + awater AS stated,
        count(*) FILTER (vertex_no = 0 AND ring_no = 0)::INT AS polygons,
        count(*) FILTER (vertex_no = 0 AND ring_no > 0)::INT AS holes,
        count(lon)::INT AS vertices, max(lon) - min(lon) > 180 AS spans_antimeridian
    FROM block_groups g LEFT JOIN block_group_vertices USING (geoid) GROUP BY ALL
)
SELECT c.geoid, polygons, holes, vertices, area_m2, area_m2 / nullif(stated, 0) AS area_ratio, spans_antimeridian,
    CASE WHEN centroid_lon IS NOT NULL THEN p.geoid IS NOT NULL END AS centroid_inside
FROM counts c
LEFT JOIN outline_centroids USING (geoid)
LEFT JOIN points_in_groups p ON p.geoid = c.geoid AND x = centroid_lon AND y = centroid_lat
