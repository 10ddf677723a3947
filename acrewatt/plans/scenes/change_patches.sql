-- uses: cloud_free_composite
WITH RECURSIVE changed AS (
    SELECT grid_code, pixel_row, pixel_col, pixel_row::BIGINT * 1000000 + pixel_col AS place,
        sum(if(period = 'after', 1, -1) * (red + green + blue)) AS gain
    FROM cloud_free_composite GROUP BY ALL HAVING count(*) = 2 AND gain >= 2400
), spreading(grid_code, place, origin) AS (
    SELECT grid_code, place, place FROM changed c
    WHERE NOT EXISTS (SELECT 1 FROM changed WHERE grid_code = c.grid_code AND place IN (c.place - 1, c.place - 1000000))
    UNION
    SELECT grid_code, place, origin
    FROM (SELECT grid_code, place + unnest([-1000000, -1, 1, 1000000]) AS place, origin FROM spreading)
    JOIN changed USING (grid_code, place) WHERE origin < place
), labelled AS (
    SELECT grid_code, place, min(origin) AS origin FROM spreading GROUP BY ALL
)
SELECT grid_code, (origin // 1000000)::INT AS first_row, (origin % 1000000)::INT AS first_col,
    max(pixel_row) AS last_row,
    min(pixel_col) AS min_col, max(pixel_col) AS max_col, count(*) AS pixels, avg(gain) AS mean_gain
FROM changed JOIN labelled USING (grid_code, place) GROUP BY grid_code, origin
