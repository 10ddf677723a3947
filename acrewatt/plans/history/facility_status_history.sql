-- uses: export_entries
WITH runs AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY facility_name, state, status ORDER BY export_no) AS run
    FROM export_entries
)
SELECT arg_min(export_row, export_no) AS export_row, facility_name, state,
    (row_number() OVER (PARTITION BY facility_name, state ORDER BY min(export_no)))::INT AS spell_no,
    status, min(exported_at) AS valid_from, arg_max_null(next_at, export_no) AS valid_to
FROM runs GROUP BY facility_name, state, status, run
