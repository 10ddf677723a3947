-- uses: duplicate_facility_pairs
WITH RECURSIVE links AS (
    SELECT unnest([first_row, second_row]) AS one, unnest([second_row, first_row]) AS other FROM duplicate_facility_pairs
), spreading(source_row, origin) AS (
    SELECT source_row, source_row FROM kept_facilities
    UNION
    SELECT other, origin FROM spreading JOIN links ON one = source_row WHERE origin < other
)
SELECT site_row, count(*) AS entries,
    first(facility_name ORDER BY source_row) AS facility_name,
    first(lat ORDER BY source_row) AS lat, first(long ORDER BY source_row) AS long,
    any_value(state ORDER BY source_row) AS state, any_value(status ORDER BY source_row) AS status,
    any_value(operator_name ORDER BY source_row) AS operator_name, any_value(acres ORDER BY source_row) AS acres,
    any_value(f.mw_min ORDER BY source_row) AS mw_min,
    first(mw_max ORDER BY source_row) FILTER (f.mw_min IS NOT NULL) AS mw_max,
    count(*) FILTER (community_pushback = 'Yes') > 0 AS contested, count(DISTINCT f.status) > 1 AS status_conflict
FROM kept_facilities f JOIN (SELECT source_row, min(origin) AS site_row FROM spreading GROUP BY ALL) USING (source_row)
GROUP BY site_row
