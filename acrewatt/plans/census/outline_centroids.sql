-- uses: outline_edges
-- The latitude is found by bisection, which shares nothing with the series that the library uses.
WITH risen AS (
    SELECT *, sin(radians(lat0)) AS s, [
        a / (2 * k0) * (1 - e * e) * (atanh(e * d / (1 - e * e * s * (s + d))) / e
            + d * (1 + e * e * s * (s + d)) / (1 - (e * s) ^ 2) / (1 - (e * (s + d)) ^ 2))
        FOR d IN [2 * cos(radians(l + lat0) / 2) * sin(radians(l - lat0) / 2) FOR l IN [lat, next_lat]]
    ] AS rises
    FROM outline_edges, wgs84
), crossed AS (
    SELECT *, a * k0 * radians((lon - lon0) * rises[2] - (next_lon - lon0) * rises[1]) AS twice FROM risen
), rings AS (
    SELECT geoid, abs(sum(twice)) / 2 * if(ring_no = 0, 1, -1) AS area,
        sum(twice * (x_m + next_x - 2 * x0)) / nullif(3 * sum(twice), 0) + x0 AS x,
        sum(twice * (y_m + next_y - 2 * y0)) / nullif(3 * sum(twice), 0) + y0 AS y
    FROM crossed GROUP BY geoid, polygon_no, ring_no, x0, y0
), outlines AS (
    SELECT geoid, sum(area) AS area_m2, sum(area * x) / sum(area) AS x, sum(area * y) / sum(area) AS y
    FROM rings GROUP BY geoid
)
SELECT geoid, area_m2,
    CASE WHEN area_m2 > 0 THEN degrees(x / (a * k0)) END AS centroid_lon,
    CASE WHEN area_m2 > 0 THEN degrees(list_reduce([pi() / 2 ^ i FOR i IN range(2, 56)],
        lambda phi, step: phi + step * sign(y - a / (2 * k0) * (1 - e * e)
            * (sin(phi) / (1 - (e * sin(phi)) ^ 2) + atanh(e * sin(phi)) / e)), 0::DOUBLE)) END AS centroid_lat
FROM outlines, wgs84
