-- uses: crop_selection
WITH outcomes AS (
    SELECT source_row, s.period, status, scene_id, acquired_at, cloud_cover
    FROM crop_selection s LEFT JOIN catalog_scenes USING (scene_id)
)
SELECT source_row, facility_name, state, slug, lat, lon, buffer_m,
    b.status AS before_status, b.scene_id AS before_item_id, b.acquired_at AS before_date,
        b.cloud_cover AS before_cloud_cover,
    a.status AS after_status, a.scene_id AS after_item_id, a.acquired_at AS after_date,
        a.cloud_cover AS after_cloud_cover
FROM imagery_sites JOIN outcomes b USING (source_row) JOIN outcomes a USING (source_row)
WHERE b.period = 'before' AND a.period = 'after'
