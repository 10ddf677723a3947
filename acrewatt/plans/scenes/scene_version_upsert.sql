SELECT product, grid_code, acquired_at, scene_id, published_at, cloud_cover,
    (count(*) OVER acquisition)::INT AS versions, min(published_at) OVER acquisition AS first_published_at
FROM (SELECT DISTINCT * FROM scenes WHERE acquired_at IS NOT NULL)
WINDOW acquisition AS (PARTITION BY product, grid_code, acquired_at)
QUALIFY row_number() OVER (acquisition ORDER BY published_at DESC, scene_id DESC) = 1
