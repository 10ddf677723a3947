-- uses: catalog_scenes
WITH fetched AS (SELECT DISTINCT *, band IN ('B04', 'B03', 'B02') AS counts FROM scene_tiles)
SELECT scene_id, width IS NOT NULL AS in_catalog, count(DISTINCT band) FILTER (counts)::INT AS bands,
    count(*) FILTER (counts) AS tiles, count(*) FILTER (counts AND len(dn) < 256) AS short_tiles,
    (3 * ceil(width / 16) * ceil(height / 16))::BIGINT AS expected_tiles,
    in_catalog AND bands = 3 AND is_utm AS readable
FROM catalog_scenes FULL JOIN fetched USING (scene_id) GROUP BY scene_id, width, height, is_utm
