-- uses: crop_windows
WITH spans AS (
    SELECT source_row, scene_id,
        list_distinct([r // 16 FOR r IN range(height)
            IF r BETWEEN first_row - 1 AND first_row + ceil(size_px) + 1]) AS rs,
        list_distinct([c // 16 FOR c IN range(width)
            IF c BETWEEN first_col - 1 AND first_col + ceil(size_px) + 1]) AS cs
    FROM crop_windows JOIN catalog_scenes USING (scene_id) WHERE attempt_no = 1
), needs AS (
    SELECT *, unnest(cs)::INT AS tile_col FROM (SELECT *, unnest(rs)::INT AS tile_row FROM spans)
)
SELECT scene_id, tile_row, tile_col, count(DISTINCT source_row) AS sites,
    3 - count(DISTINCT band) FILTER (band IN ('B04', 'B03', 'B02'))::INT AS bands_missing
FROM needs LEFT JOIN scene_tiles USING (scene_id, tile_row, tile_col) GROUP BY ALL
