-- uses: parsed_lines, export_series
SELECT export_no::INT AS version_no, exported_at, count(*) AS raw_count,
    count(*) FILTER (lat = 0 OR long = 0) AS bad_coord_count,
    count(*) FILTER (is_kept AND (mw IS NULL OR trim(mw, ' ') = '')) AS mw_null_count,
    count(*) FILTER (is_kept AND trim(mw, ' ') <> '' AND mw_min IS NULL) AS mw_parse_failures,
    count(*) FILTER (is_kept) AS clean_count, next_at IS NULL AS is_current
FROM parsed_lines JOIN export_series USING (exported_at) GROUP BY ALL
