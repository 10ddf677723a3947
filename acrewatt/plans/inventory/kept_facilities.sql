-- uses: parsed_lines
SELECT * EXCLUDE (export_row, exported_at, received_at, is_kept)
FROM parsed_lines
WHERE source_row IS NOT NULL AND is_kept
