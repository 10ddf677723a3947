-- uses: facilities_within_a_mile
WITH named AS (
    SELECT source_row, state, [
        CASE WHEN unicode(letter) < 128 THEN lower(letter) ELSE letter END
        FOR letter IN regexp_extract_all(facility_name, '[A-Za-z0-9]|[^\x00-\x7f]')
    ] AS name
    FROM kept_facilities
)
SELECT one AS first_row, other AS second_row, (a.name <> b.name)::INT AS name_edits,
    a.state IS NOT DISTINCT FROM b.state AS same_state, distance_mi
FROM facilities_within_a_mile
JOIN named a ON a.source_row = one
JOIN named b ON b.source_row = other
WHERE one < other AND distance_mi <= 0.5 AND len(a.name) > 0 AND len(b.name) > 0
    AND list_bool_or([
        a.name[:i] = b.name[:i] AND (
            a.name[i + 2:] = b.name[i + 2:] OR a.name[i + 1:] = b.name[i + 2:] OR a.name[i + 2:] = b.name[i + 1:])
        FOR i IN range(len(a.name) + 1)])
