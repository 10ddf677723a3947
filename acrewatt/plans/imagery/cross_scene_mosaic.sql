-- uses: attempt_pixels
WITH judged AS (
    SELECT *, least(stddev_pop(red) OVER crop, stddev_pop(green) OVER crop, stddev_pop(blue) OVER crop) >= 5
        AND least(red, green, blue) > 0 AS fills
    FROM attempt_pixels WHERE attempt_no = 1 WINDOW crop AS (PARTITION BY source_row, period, scene_rank)
), uppermost AS (
    SELECT * FROM judged
    QUALIFY row_number() OVER (PARTITION BY source_row, period, i ORDER BY fills DESC, scene_rank) = 1
)
SELECT source_row, period, count(DISTINCT scene_rank) FILTER (fills)::INT AS scenes_used,
    count(*) FILTER (NOT fills)::INT AS gap_pixels, avg(red) FILTER (fills) AS red_mean,
    avg(green) FILTER (fills) AS green_mean, avg(blue) FILTER (fills) AS blue_mean
FROM uppermost GROUP BY source_row, period
