-- uses: kept_facilities, outline_centroids
-- Which groups contain each facility and each centroid.
WITH points AS (
    SELECT long AS x, lat AS y FROM kept_facilities UNION SELECT centroid_lon, centroid_lat FROM outline_centroids
), rings AS (
    SELECT x, y, geoid, polygon_no, ring_no,
        bool_or((next_lon - lon) * (y - lat) = (next_lat - lat) * (x - lon)
            AND x BETWEEN least(lon, next_lon) AND greatest(lon, next_lon)) AS touches,
        count(*) FILTER ((lat > y) <> (next_lat > y)
            AND x < lon + (y - lat) * (next_lon - lon) / nullif(next_lat - lat, 0)) % 2 = 1 AS encloses
    FROM points JOIN outline_edges ON y >= least(lat, next_lat) AND y <= greatest(lat, next_lat)
    GROUP BY ALL
)
SELECT DISTINCT x, y, geoid FROM rings GROUP BY x, y, geoid, polygon_no
HAVING bool_or(touches) OR (bool_or(encloses AND ring_no = 0) AND NOT bool_or(encloses AND ring_no > 0))
