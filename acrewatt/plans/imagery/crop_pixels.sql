-- uses: attempt_pixels
WITH by_band AS (
    SELECT source_row, period, scene_id, i, unnest(['B04', 'B03', 'B02']) AS band, unnest([red, green, blue]) AS value
    FROM attempt_pixels JOIN scene_candidates USING (source_row, period, scene_rank)
        WHERE scene_rank = 1 AND attempt_no = 1
)
SELECT source_row, period, band, scene_id, list(value ORDER BY i) AS dn, avg(value) AS mean_dn,
    avg(value) FILTER (i < 1800) AS north_mean, avg(value) FILTER (i % 60 < 30) AS west_mean
FROM by_band GROUP BY ALL
