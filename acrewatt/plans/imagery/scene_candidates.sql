-- uses: imagery_sites, catalog_scenes
SELECT source_row, period,
    (row_number() OVER (site_period ORDER BY cloud_cover, acquired_at DESC, scene_id))::INT AS scene_rank,
    scene_id, acquired_at, cloud_cover, count(*) OVER site_period AS matches
FROM imagery_sites
JOIN catalog_scenes ON minx <= bbox.maxx AND bbox.minx <= maxx AND miny <= bbox.maxy AND bbox.miny <= maxy
WHERE is_clear AND has_box AND period IS NOT NULL
WINDOW site_period AS (PARTITION BY source_row, period)
QUALIFY scene_rank <= 5
