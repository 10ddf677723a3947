-- uses: scene_raster_audit
-- Every pixel of every readable scene.
WITH stored AS (
    SELECT scene_id, band, 16 * tile_row + i // 16 AS pixel_row, 16 * tile_col + i % 16 AS pixel_col, value
    FROM (SELECT scene_id, band, tile_row, tile_col, unnest(dn) AS value, generate_subscripts(dn, 1) - 1 AS i
        FROM scene_tiles)
), by_row AS (
    SELECT scene_id, width, unnest(range(height)) AS pixel_row
    FROM catalog_scenes JOIN scene_raster_audit USING (scene_id) WHERE readable
), places AS (
    SELECT scene_id, pixel_row, unnest(range(width)) AS pixel_col FROM by_row
)
SELECT scene_id, pixel_row, pixel_col, coalesce(max(value) FILTER (band = 'B04'), 0) AS red,
    coalesce(max(value) FILTER (band = 'B03'), 0) AS green, coalesce(max(value) FILTER (band = 'B02'), 0) AS blue
FROM places LEFT JOIN stored USING (scene_id, pixel_row, pixel_col) GROUP BY ALL
