-- uses: parsed_lines
SELECT count(*) AS raw_count,
    count(*) FILTER (lat = 0 OR long = 0) AS bad_coord_count,
    count(*) FILTER ((lat = 0 OR long = 0) IS NULL) AS null_coord_count,
    count(*) FILTER (is_kept AND (mw IS NULL OR trim(mw, ' ') = '')) AS mw_null_count,
    count(*) FILTER (is_kept AND trim(mw, ' ') <> '' AND mw_min IS NULL) AS mw_parse_failures,
    count(*) FILTER (is_kept) AS clean_count
FROM parsed_lines
WHERE source_row IS NOT NULL
