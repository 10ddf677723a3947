-- uses: crop_selection, cloud_free_composite
WITH judged AS (
    SELECT s.source_row, s.period, least(p.red - c.red, p.green - c.green, p.blue - c.blue) > 1000 AS is_cloudy
    FROM crop_selection s
    JOIN crop_windows w USING (source_row, period, scene_rank, attempt_no, scene_id)
    JOIN catalog_scenes g USING (scene_id) JOIN readable_pixels p USING (scene_id)
    JOIN cloud_free_composite c
        ON (c.grid_code, c.period, c.pixel_row, c.pixel_col) = (g.grid_code, s.period, p.pixel_row, p.pixel_col)
    WHERE c.observations >= 3 AND least(p.red, p.green, p.blue) > 0
        AND origin_x + (p.pixel_col + 0.5) * pixel_m - left_x BETWEEN 0 AND 2 * s.used_buffer_m
        AND top_y - (origin_y - (p.pixel_row + 0.5) * pixel_m) BETWEEN 0 AND 2 * s.used_buffer_m
)
SELECT source_row, s.period, scene_id, cloud_cover, count(is_cloudy) AS judged_pixels,
    count(*) FILTER (is_cloudy) AS cloudy_pixels, avg(is_cloudy::INT) AS cloudy_fraction
FROM crop_selection s LEFT JOIN judged USING (source_row, period) JOIN catalog_scenes USING (scene_id)
GROUP BY ALL
