-- uses: scored_facilities
WITH written AS (
    SELECT *, [
        rtrim(rtrim(format('{:,.3f}', round(figure::VARCHAR::DECIMAL(38, 12), 3)::DOUBLE), '0'), '.')
        FOR figure IN [mw_min, mw_max, acres, population_within_3mi]
    ] AS texts
    FROM scored_facilities
)
SELECT source_row, facility_name, concat_ws(', ', city, state) AS place_label, status,
    CASE WHEN mw_min IS NULL OR mw_min = 0 THEN 'MW not disclosed' WHEN mw_min = mw_max THEN texts[1] || ' MW'
        ELSE texts[1] || '-' || coalesce(texts[2], 'n/a') || ' MW' END AS capacity_label,
    texts[3] || ' acres' AS acres_label, 'Population within 3mi: ' || texts[4] AS population_label,
    CASE WHEN community_pushback = 'Yes' THEN 'Documented community pushback' END AS pushback_label,
    CASE WHEN community_pushback = 'Yes' THEN petition_url END AS petition_url
FROM written
