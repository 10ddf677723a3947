-- uses: crop_selection
SELECT source_row, s.period,
    regexp_replace(slug || '_' || source_row || '_' || s.period, '[^A-Za-z0-9_-]', '_', 'g') AS file_stem,
    crs, left_x, top_y, 2 * s.used_buffer_m / 60 AS pixel_m, 60 AS width, 60 AS height
FROM crop_selection s
JOIN crop_windows USING (source_row, period, scene_rank, attempt_no, scene_id)
JOIN imagery_sites USING (source_row) JOIN catalog_scenes USING (scene_id)
