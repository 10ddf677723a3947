-- Every scene once, with what the catalog alone says about its use.
SELECT DISTINCT *, make_timestamp(epoch_us(acquired_at))::DATE AS day,
    CASE WHEN day BETWEEN '2017-06-01' AND '2018-09-30' THEN 'before'
        WHEN day BETWEEN '2025-06-01' AND '2026-09-30' THEN 'after' END AS period,
    product = 'l2a' AND cloud_cover < 40 AS is_clear,
    NOT (isnan(bbox.minx) OR isnan(bbox.miny) OR isnan(bbox.maxx) OR isnan(bbox.maxy)) AS has_box,
    coalesce(regexp_full_match(crs, 'EPSG:32[67]\d\d') AND crs[9:] BETWEEN '01' AND '60', false) AS is_utm
FROM scenes
