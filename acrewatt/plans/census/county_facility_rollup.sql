-- uses: facility_host_block_group, populated_groups
WITH hosted AS (
    SELECT geoid, count(*) AS facilities, count(*) FILTER (is_emerging) AS emerging, sum(mw_min) AS mw
    FROM facility_host_block_group JOIN kept_facilities USING (source_row) GROUP BY geoid
), areas AS (
    SELECT *, unnest(['county', 'state', 'nation']) AS level, unnest([geoid[:5], geoid[:2], 'ALL']) AS area_code
    FROM populated_groups LEFT JOIN hosted USING (geoid)
)
SELECT level, area_code, sum(population)::BIGINT AS population, coalesce(sum(facilities), 0)::BIGINT AS facilities,
    coalesce(sum(emerging), 0)::BIGINT AS emerging, coalesce(sum(mw), 0) AS reported_mw,
    100000 * coalesce(sum(facilities), 0) / nullif(sum(population), 0) AS facilities_per_100k
FROM areas GROUP BY level, area_code
