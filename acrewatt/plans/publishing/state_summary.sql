-- uses: scored_facilities
SELECT (row_number() OVER (ORDER BY count(*) DESC, state))::INT AS state_rank, state, count(*) AS total_facilities,
    count(*) FILTER (is_emerging) AS emerging, count(*) FILTER (status = 'Operating') AS operating,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    round_even(round(10 * fsum(coalesce(mw_min, 0)), 8), 0) / 10 AS reported_mw,
    floor(median(population_within_3mi))::BIGINT AS median_pop_3mi,
    count(*) FILTER (community_pushback = 'Yes') AS pushback_count
FROM scored_facilities WHERE state IS NOT NULL GROUP BY state
