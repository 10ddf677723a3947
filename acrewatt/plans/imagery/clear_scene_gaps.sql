-- uses: kept_facilities, catalog_scenes
WITH sightings AS (
    SELECT source_row, day, nullif(day - lag(day) OVER (PARTITION BY source_row ORDER BY day), 0) AS gap
    FROM kept_facilities JOIN catalog_scenes
        ON long BETWEEN bbox.minx AND bbox.maxx AND lat BETWEEN bbox.miny AND bbox.maxy
    WHERE is_clear AND has_box AND day IS NOT NULL
)
SELECT source_row, count(day) AS clear_scenes, count(DISTINCT day) AS clear_days, min(day) AS first_day,
    max(day) AS last_day, max(gap)::INT AS longest_gap_days
FROM kept_facilities LEFT JOIN sightings USING (source_row) GROUP BY source_row
