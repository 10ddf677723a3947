-- uses: crop_selection
-- Both periods shrink by the same steps, so the smaller half-width is that of the later attempt.
WITH common AS (
    SELECT source_row, period, scene_rank, scene_id, max(attempt_no) OVER site AS attempt_no,
        min(used_buffer_m) OVER site AS common_buffer_m
    FROM crop_selection WHERE status LIKE 'ok%' WINDOW site AS (PARTITION BY source_row)
), pixels AS (
    SELECT * FROM common JOIN attempt_pixels USING (source_row, period, scene_rank, attempt_no)
), compared AS (
    SELECT source_row, b.scene_id AS before_scene_id, a.scene_id AS after_scene_id, a.common_buffer_m,
        least(a.red, a.green, a.blue, b.red, b.green, b.blue) > 0 AS is_valid,
        abs(a.red - b.red) + abs(a.green - b.green) + abs(a.blue - b.blue) AS difference,
        a.red + a.green + a.blue AS after_sum, b.red + b.green + b.blue AS before_sum
    FROM pixels b JOIN pixels a USING (source_row, i) WHERE b.period = 'before' AND a.period = 'after'
)
SELECT source_row, before_scene_id, after_scene_id, common_buffer_m, count(*) FILTER (is_valid)::INT AS valid_pixels,
    avg(difference) FILTER (is_valid) AS mean_difference,
    sum(after_sum) FILTER (is_valid) / sum(before_sum) FILTER (is_valid) AS brightness_ratio
FROM compared GROUP BY ALL
