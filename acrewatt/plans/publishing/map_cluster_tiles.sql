-- uses: kept_facilities
SELECT zoom::INT AS zoom, least(2 ^ zoom - 1, floor(2 ^ zoom * (long + 180) / 360))::INT AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(f.lat))) / pi()) / 2)::INT AS tile_y, status_group,
    count(*) AS facilities, avg(f.lat) AS lat, avg(long) AS lon, min(source_row) AS first_row
FROM kept_facilities f, range(3, 20) t(zoom)
WHERE f.lat BETWEEN -85.05 AND 85.05 AND long BETWEEN -180 AND 180 GROUP BY ALL
