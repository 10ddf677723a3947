-- uses: readable_pixels
SELECT grid_code, period, pixel_row::INT AS pixel_row, pixel_col::INT AS pixel_col, count(*)::INT AS observations,
    median(red) AS red, median(green) AS green, median(blue) AS blue
FROM readable_pixels p JOIN catalog_scenes USING (scene_id)
WHERE is_clear AND period IS NOT NULL AND p.red > 0 AND p.green > 0 AND p.blue > 0
GROUP BY ALL
