SELECT exported_at, row_number() OVER in_time AS export_no, lead(exported_at) OVER in_time AS next_at
FROM (SELECT DISTINCT exported_at FROM facility_exports)
WINDOW in_time AS (ORDER BY exported_at)
