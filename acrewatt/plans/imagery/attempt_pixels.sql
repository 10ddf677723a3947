-- uses: crop_windows, readable_pixels
-- All 60 x 60 pixels of every attempt at a readable scene.
WITH centres AS (
    SELECT source_row, w.period, scene_rank, attempt_no, scene_id, i,
        (left_x + (i % 60 + 0.5) * used_buffer_m / 30 - origin_x) / pixel_m - 0.5 AS u,
        (origin_y - (top_y - (i // 60 + 0.5) * used_buffer_m / 30)) / pixel_m - 0.5 AS v
    FROM crop_windows w JOIN catalog_scenes USING (scene_id) JOIN scene_raster_audit USING (scene_id), range(3600) t(i)
    WHERE readable
), corners AS (
    SELECT centres.*, floor(v)::BIGINT + down AS pixel_row, floor(u)::BIGINT + across AS pixel_col,
        (1 - abs(v - pixel_row)) * (1 - abs(u - pixel_col)) AS weight
    FROM centres, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(down, across)
)
SELECT source_row, period, scene_rank, attempt_no, i,
    floor(sum(weight * coalesce(COLUMNS('^(red|green|blue)$'), 0)) + 0.5)::INT AS '\1'
FROM corners LEFT JOIN readable_pixels USING (scene_id, pixel_row, pixel_col) GROUP BY ALL
