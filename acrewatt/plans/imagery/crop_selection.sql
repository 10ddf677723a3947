-- uses: attempt_quality
WITH final_attempts AS (
    SELECT * FROM attempt_quality
    WINDOW scene AS (PARTITION BY source_row, period, scene_rank)
    QUALIFY attempt_no = coalesce(min(attempt_no) FILTER (nodata_fraction < 0.02) OVER scene,
        max(attempt_no) OVER scene)
), deciding AS (
    SELECT * FROM scene_candidates LEFT JOIN final_attempts USING (source_row, period, scene_rank)
    WINDOW site AS (PARTITION BY source_row, period)
    QUALIFY scene_rank = coalesce(min(scene_rank) FILTER (acceptable IS NOT false) OVER site, max(scene_rank) OVER site)
)
SELECT source_row, period,
    CASE WHEN d.scene_id IS NULL THEN 'no_scene_found' WHEN missing IS NULL THEN 'error: unreadable scene'
        WHEN nodata_fraction < 0.02 THEN 'ok'
            ELSE 'ok_partial_nodata_' || round_even(missing / 36, 0)::INT || '%' END AS status,
    w.scene_id, w.scene_rank, w.attempt_no, used_buffer_m, nodata_fraction, flat
FROM (SELECT source_row, unnest(['before', 'after']) AS period FROM imagery_sites)
LEFT JOIN deciding d USING (source_row, period)
LEFT JOIN crop_windows w USING (source_row, period, scene_rank, attempt_no)
