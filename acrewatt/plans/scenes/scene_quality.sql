-- uses: readable_pixels
SELECT scene_id, count(*) AS pixels, avg((red + green + blue = 0)::INT) AS nodata_fraction,
    count(*) FILTER (red + green + blue > 0 AND 0 IN (red, green, blue)) AS partial_pixels,
    count(*) FILTER (65535 IN (red, green, blue)) AS saturated_pixels,
    stddev_pop(red) AS red_std, stddev_pop(green) AS green_std, stddev_pop(blue) AS blue_std,
    least(red_std, green_std, blue_std) < 5 AS flat, nodata_fraction < 0.02 AND NOT flat AS acceptable
FROM readable_pixels GROUP BY scene_id
