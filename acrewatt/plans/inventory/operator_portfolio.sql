-- uses: kept_facilities
SELECT nullif(lower(trim(operator_name, ' ')), '') AS operator_key,
    count(*) AS facilities, count(DISTINCT state) AS states, count(*) FILTER (is_emerging) AS emerging,
    count(*) FILTER (status = 'Operating') AS operating, count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) FILTER (community_pushback = 'Yes') AS pushback_count, sum(coalesce(mw_min, 0)) AS reported_mw,
    first(source_row ORDER BY mw_min DESC, source_row) FILTER (mw_min IS NOT NULL) AS largest_row
FROM kept_facilities
GROUP BY 1
