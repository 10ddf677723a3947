-- uses: attempt_pixels
SELECT source_row, period, scene_rank, attempt_no, count(*) FILTER (red + green + blue = 0) AS missing,
    missing / 3600 AS nodata_fraction,
    stddev_pop(red) AS red_std, stddev_pop(green) AS green_std, stddev_pop(blue) AS blue_std,
    least(red_std, green_std, blue_std) < 5 AS flat, nodata_fraction < 0.02 AND NOT flat AS acceptable
FROM attempt_pixels GROUP BY source_row, period, scene_rank, attempt_no
