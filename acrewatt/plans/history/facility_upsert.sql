-- uses: export_entries
SELECT facility_name, state, export_row, status, community_pushback, lat, long, mw_min, mw_max,
    min(exported_at) OVER facility AS first_seen, max(exported_at) OVER facility AS last_seen,
    (count(*) OVER facility)::INT AS exports_seen, next_at IS NULL AS is_listed
FROM export_entries
WINDOW facility AS (PARTITION BY facility_name, state)
QUALIFY exported_at = last_seen
