-- uses: utm_points
WITH RECURSIVE attempts(source_row, attempt_no, used_buffer_m) AS (
    SELECT source_row, 1, buffer_m FROM imagery_sites
    UNION ALL
    SELECT source_row, attempt_no + 1, greatest(0.6 * used_buffer_m, 500) FROM attempts WHERE used_buffer_m > 500
)
SELECT source_row, c.period, scene_rank, attempt_no, scene_id, used_buffer_m,
    x - used_buffer_m AS left_x, y + used_buffer_m AS top_y,
    floor((left_x - origin_x) / pixel_m)::BIGINT AS first_col, floor((origin_y - top_y) / pixel_m)::BIGINT AS first_row,
    2 * used_buffer_m / pixel_m AS size_px,
    first_col >= 0 AND first_row >= 0 AND (left_x - origin_x) / pixel_m + size_px <= width
        AND (origin_y - top_y) / pixel_m + size_px <= height AS inside_scene
FROM scene_candidates c
JOIN catalog_scenes USING (scene_id) JOIN utm_points USING (source_row, crs) JOIN attempts USING (source_row)
WHERE NOT is_own
