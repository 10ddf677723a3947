-- Every line of the newest inventory and of the earlier exports, typed but not yet filtered.
WITH lines AS (
    SELECT * FROM facilities
    UNION ALL BY NAME
    SELECT DISTINCT * FROM facility_exports
), filled AS (
    SELECT source_row, export_row, exported_at, received_at,
        nullif(COLUMNS(* EXCLUDE (source_row, export_row, exported_at, received_at)), '')
    FROM lines
), pieces AS (
    SELECT *, string_split_regex(replace(mw, ',', ''), '[-\x{2010}-\x{2015}\x{2212}]') AS ends FROM filled
), numbered AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN [lat, long, ends[1], ends[least(2, len(ends))], replace(property_size_acres, ',', '')]
    ] AS numbers, [
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(cell, ' '), ' ')], ' ')
        FOR cell IN [location_confidence, community_pushback]
    ] AS titles
    FROM pieces
)
SELECT * EXCLUDE (ends, numbers, titles) REPLACE (
        titles[1] AS location_confidence, titles[2] AS community_pushback, numbers[1] AS lat, numbers[2] AS long),
    numbers[3] AS mw_min, numbers[4] AS mw_max,
    status IN ('Proposed', 'Pre-proposal', 'Approved/Permitted/Under construction', 'Expanding') AS is_emerging,
    numbers[5] AS acres,
    CASE WHEN is_emerging THEN 'emerging' WHEN status = 'Operating' THEN 'operating' ELSE 'other' END AS status_group,
    coalesce(numbers[1] <> 0 AND numbers[2] <> 0, false) AS is_kept
FROM numbered
