-- uses: parsed_lines
SELECT * EXCLUDE (source_row, notes, is_kept) FROM parsed_lines WHERE export_row IS NOT NULL AND is_kept
