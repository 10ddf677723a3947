-- uses: export_entries
WITH compared AS (
    SELECT coalesce(b.exported_at, a.next_at) AS exported_at, coalesce(b.facility_name,
        a.facility_name) AS facility_name,
        coalesce(b.state, a.state) AS state,
        CASE WHEN a.export_row IS NULL THEN 'added' WHEN b.export_row IS NULL THEN 'removed' ELSE 'changed' END
            AS change_kind,
        CASE WHEN change_kind = 'changed' THEN concat_ws(',',
            if(a.community_pushback IS DISTINCT FROM b.community_pushback, 'community_pushback', NULL),
            if(a.lat <> b.lat, 'lat', NULL),
            if(a.long <> b.long, 'long', NULL),
            if(a.mw_max IS DISTINCT FROM b.mw_max, 'mw_max', NULL),
            if(a.mw_min IS DISTINCT FROM b.mw_min, 'mw_min', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL)) END AS changed_fields,
        a.export_row AS old_row, b.export_row AS new_row
    FROM (SELECT * FROM export_entries WHERE next_at IS NOT NULL) a
    FULL JOIN (SELECT * FROM export_entries WHERE export_no > 1) b
        ON a.next_at = b.exported_at AND a.facility_name IS NOT DISTINCT FROM b.facility_name
        AND a.state IS NOT DISTINCT FROM b.state
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
