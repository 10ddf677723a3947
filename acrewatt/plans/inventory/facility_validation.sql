-- uses: parsed_lines
SELECT * FROM (
    SELECT source_row, unnest([
        CASE WHEN lat = 0 OR long = 0 THEN 'placeholder_coordinate' END,
        CASE WHEN lat IS NULL OR long IS NULL THEN 'missing_coordinate' END,
        CASE WHEN abs(lat) > 90 OR abs(long) > 180 THEN 'coordinate_out_of_range' END,
        CASE WHEN trim(mw, ' ') <> '' AND mw_min IS NULL THEN 'unparsed_capacity' END,
        CASE WHEN mw_min > mw_max THEN 'reversed_capacity' END,
        CASE WHEN trim(property_size_acres, ' ') <> '' AND acres IS NULL THEN 'unparsed_acreage' END,
        CASE WHEN facility_name IS NULL OR trim(facility_name, ' ') = '' THEN 'missing_name' END,
        CASE WHEN state IS NULL OR state NOT IN (SELECT state FROM state_codes) THEN 'unknown_state' END,
        CASE WHEN status IS NULL OR NOT (is_emerging OR status IN ('Operating', 'Cancelled', 'Suspended'))
            THEN 'unknown_status' END
    ]) AS problem, NOT is_kept AS dropped
    FROM parsed_lines
    WHERE source_row IS NOT NULL
) WHERE problem IS NOT NULL
