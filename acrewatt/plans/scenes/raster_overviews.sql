-- uses: readable_pixels
WITH by_band AS (
    SELECT scene_id, pixel_row, pixel_col, unnest(['B04', 'B03', 'B02']) AS band, unnest([red, green, blue]) AS value
    FROM readable_pixels
), reduced AS (
    SELECT scene_id, band, factor, pixel_row // factor AS r, pixel_col // factor AS c,
        coalesce(floor(avg(nullif(value, 0)) + 0.5), 0)::INT AS mean
    FROM (SELECT *, unnest([2, 4, 8]) AS factor FROM by_band) GROUP BY ALL
)
SELECT scene_id, band, factor, r::INT AS pixel_row, list(mean ORDER BY c) AS dn FROM reduced GROUP BY ALL
