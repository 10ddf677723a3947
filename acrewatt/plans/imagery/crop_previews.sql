-- uses: crop_selection
WITH chosen AS (
    SELECT source_row, period, scene_id, unnest(['red', 'green', 'blue']) AS band, unnest([red, green, blue]) AS value
    FROM crop_selection JOIN attempt_pixels USING (source_row, period, scene_rank, attempt_no)
), limits AS (
    SELECT source_row, period, coalesce(quantile_cont(nullif(value, 0), 0.02::DOUBLE), 0) AS p2,
        coalesce(quantile_cont(nullif(value, 0), 0.98::DOUBLE), 3000) AS p98
    FROM chosen GROUP BY ALL
), stretched AS (
    SELECT *, floor(255 * greatest(0, least(1, (value - p2) / (p98 - p2 + 1e-6)))) AS shade
    FROM chosen JOIN limits USING (source_row, period)
)
SELECT source_row, period, scene_id, p2, p98, avg(shade) FILTER (band = 'red') AS red_mean,
    avg(shade) FILTER (band = 'green') AS green_mean, avg(shade) FILTER (band = 'blue') AS blue_mean
FROM stretched GROUP BY ALL
