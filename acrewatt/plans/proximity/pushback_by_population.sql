-- uses: scored_facilities
WITH compared AS (
    SELECT list_max([step FOR step IN [0, 1000, 10000, 100000] IF step <= population_within_3mi]) AS step,
        community_pushback AS pushback, if(status IN ('Cancelled', 'Suspended'), 1, 0) AS stalled
    FROM scored_facilities WHERE community_pushback IN ('Yes', 'Unknown')
)
SELECT step::BIGINT AS population_floor, count(*) AS facilities, count(*) FILTER (pushback = 'Yes') AS contested,
    contested / facilities AS pushback_rate, avg(stalled) FILTER (pushback = 'Yes') AS stalled_rate_contested,
    avg(stalled) FILTER (pushback = 'Unknown') AS stalled_rate_unknown
FROM compared GROUP BY step
