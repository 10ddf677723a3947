-- uses: kept_facilities
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date_updated, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
        AND NOT contains(date_updated, '0000')
        THEN try_strptime(date_updated, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS updated
    FROM kept_facilities
)
SELECT state, count(*) AS facilities, count(mw_min) AS with_capacity, count(acres) AS with_acreage,
    count(*) FILTER (location_confidence = 'High') AS high_confidence,
    count(*) FILTER (community_pushback IN ('Yes', 'No')) AS pushback_known,
    count(updated) AS with_date, min(updated) AS oldest_update, max(updated) AS newest_update,
    100 * count(mw_min) / count(*) AS mw_reported_pct
FROM dated
GROUP BY state
