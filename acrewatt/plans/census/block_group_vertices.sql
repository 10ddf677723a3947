-- uses: wgs84
WITH texts AS (
    SELECT geoid, try(st_astext(st_geomfromwkb(geometry))) AS wkt FROM block_groups
), polygons AS (
    SELECT geoid, unnest(parts) AS polygon, generate_subscripts(parts, 1) - 1 AS polygon_no
    FROM (SELECT geoid, string_split(wkt, ')), ((') AS parts FROM texts
        WHERE regexp_matches(wkt, '^(MULTI)?POLYGON \(\('))
), rings AS (
    SELECT geoid, polygon_no, unnest(parts) AS ring, generate_subscripts(parts, 1) - 1 AS ring_no
    FROM (SELECT *, string_split(polygon, '), (') AS parts FROM polygons)
), points AS (
    SELECT geoid, polygon_no, ring_no, unnest(parts) AS point, generate_subscripts(parts, 1) - 1 AS vertex_no
    FROM (SELECT *, regexp_extract_all(ring, '[-+0-9.e]+ [-+0-9.e]+') AS parts FROM rings)
)
SELECT geoid, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no, vertex_no::INT AS vertex_no,
    split_part(point, ' ', 1)::DOUBLE AS lon, split_part(point, ' ', 2)::DOUBLE AS lat,
    a * k0 * radians(lon) AS x_m,
    a / (2 * k0) * (1 - e * e) * (sin(radians(lat)) / (1 - (e * sin(radians(lat))) ^ 2)
        - ln((1 - e * sin(radians(lat))) / (1 + e * sin(radians(lat)))) / (2 * e)) AS y_m
FROM points, wgs84
