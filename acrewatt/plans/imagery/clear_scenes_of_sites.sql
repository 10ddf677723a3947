-- uses: imagery_sites, catalog_scenes
-- Every clear, dated scene that meets a site's search box.
SELECT source_row, scene_id
FROM imagery_sites
JOIN catalog_scenes ON minx <= bbox.maxx AND bbox.minx <= maxx AND miny <= bbox.maxy AND bbox.miny <= maxy
WHERE is_clear AND has_box AND acquired_at IS NOT NULL
