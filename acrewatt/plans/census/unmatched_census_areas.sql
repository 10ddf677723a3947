-- uses: populated_groups
WITH counted AS (SELECT block_geoid[:12] AS code, count(*) AS n, sum(p0010001) AS people FROM census_blocks GROUP BY 1)
SELECT coalesce(g.geoid, code) AS geoid,
    CASE WHEN g.geoid IS NULL THEN 'no_outline' WHEN code IS NULL THEN 'no_blocks' ELSE 'no_centroid' END AS problem,
    coalesce(n, 0) AS blocks, coalesce(people, 0)::BIGINT AS population
FROM populated_groups g FULL JOIN counted ON code = g.geoid
WHERE code IS NULL OR centroid_lat IS NULL
