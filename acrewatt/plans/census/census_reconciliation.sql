WITH items AS (
    SELECT statefp, 'block' AS kind, coalesce(p0010001, 0) AS people,
        block_geoid[:12] IN (SELECT geoid FROM block_groups) AS is_matched
    FROM census_blocks
    UNION ALL
    SELECT statefp, 'group', 0, geoid IN (SELECT block_geoid[:12] FROM census_blocks) FROM block_groups
)
SELECT coalesce(statefp, 'ALL') AS statefp, count(*) FILTER (kind = 'block') AS blocks,
    coalesce(sum(people), 0)::BIGINT AS block_population, count(*) FILTER (kind = 'group') AS listed_groups,
    count(*) FILTER (kind = 'group' AND NOT is_matched) AS unmatched_groups,
    coalesce(sum(people) FILTER (is_matched), 0)::BIGINT AS represented_population,
    coalesce(sum(people) FILTER (NOT is_matched), 0)::BIGINT AS lost_population,
    CASE WHEN grouping(statefp) = 1 THEN block_population - 334735155 END AS difference, difference = 0 AS total_ok
FROM items GROUP BY ROLLUP (items.statefp)
