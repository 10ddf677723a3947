-- uses: points_in_groups
WITH hosted AS (
    SELECT source_row, state, min(geoid) AS geoid
    FROM kept_facilities LEFT JOIN points_in_groups ON x = long AND y = lat
    GROUP BY ALL
)
SELECT source_row, h.state, geoid, c.state AS host_state, upper(trim(h.state, ' ')) = c.state AS state_agrees
FROM hosted h LEFT JOIN block_groups USING (geoid) LEFT JOIN state_codes c USING (statefp)
