-- uses: block_group_vertices
SELECT *, lead(lon) OVER ring AS next_lon, lead(lat) OVER ring AS next_lat,
    lead(x_m) OVER ring AS next_x, lead(y_m) OVER ring AS next_y,
    first(lon) OVER ring AS lon0, first(lat) OVER ring AS lat0,
    first(x_m) OVER ring AS x0, first(y_m) OVER ring AS y0
FROM block_group_vertices
WINDOW ring AS (PARTITION BY geoid, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY next_lon IS NOT NULL
