-- uses: utm_points, scene_quality
WITH seen AS (
    SELECT source_row, acquired_at, scene_id, (sum(red + green + blue) // count(*))::BIGINT AS brightness
    FROM clear_scenes_of_sites JOIN imagery_sites USING (source_row) JOIN catalog_scenes USING (scene_id)
    JOIN utm_points USING (source_row, crs) JOIN scene_quality USING (scene_id) JOIN readable_pixels USING (scene_id)
    WHERE NOT is_own AND NOT flat AND least(red, green, blue) > 0 AND greatest(red, green, blue) < 5000
        AND greatest(abs(origin_x + (pixel_col + 0.5) * pixel_m - x), abs(origin_y - (pixel_row + 0.5) * pixel_m - y))
            <= sqrt(least(acres, 1e300) * 4046.86) / 2
    GROUP BY ALL
), series AS (
    SELECT *, row_number() OVER (site ORDER BY acquired_at, scene_id) AS place, count(*) OVER site AS places
    FROM seen WINDOW site AS (PARTITION BY source_row)
), sides AS (
    SELECT s.*, split.place AS split, s.place > split.place AS is_later,
        median(s.brightness) OVER (PARTITION BY s.source_row, split.place, s.place > split.place) AS middle
    FROM series s JOIN series split USING (source_row) WHERE split.place BETWEEN 2 AND split.places - 2
), steps AS (
    SELECT source_row, max(acquired_at) FILTER (NOT is_later) AS last_before,
        min(acquired_at) FILTER (is_later) AS first_after,
        max(middle) FILTER (is_later) - max(middle) FILTER (NOT is_later) AS brightness_gain
    FROM sides GROUP BY source_row, split
    QUALIFY row_number() OVER (PARTITION BY source_row ORDER BY sum(abs(brightness - middle)), split) = 1
)
SELECT source_row, (SELECT count(*) FROM seen WHERE source_row = s.source_row)::INT AS observations,
    last_before, first_after, brightness_gain
FROM imagery_sites s LEFT JOIN steps USING (source_row)
