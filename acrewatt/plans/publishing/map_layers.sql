-- uses: kept_facilities
SELECT source_row, status_group, if(status_group = 'emerging', '#c2410c', '#6b7280') AS color,
    facility_name, status, lat, long
FROM kept_facilities WHERE status_group <> 'operating'
