-- uses: kept_export_lines, export_series
SELECT * FROM kept_export_lines JOIN export_series USING (exported_at)
QUALIFY export_row = min(export_row) OVER (PARTITION BY facility_name, state, exported_at)
