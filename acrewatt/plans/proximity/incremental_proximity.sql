-- uses: scored_facilities, kept_export_lines
SELECT source_row, EXISTS (
    SELECT 1 FROM kept_export_lines e
    WHERE e.exported_at = (SELECT max(exported_at) FROM facility_exports) AND e.lat = f.lat AND e.long = f.long
) AS reused, COLUMNS('_within_')
FROM scored_facilities f
