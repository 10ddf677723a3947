-- uses: scored_facilities
SELECT source_row, facility_name, state, population_within_3mi,
    rank() OVER (ORDER BY population_within_3mi DESC) AS national_rank,
    rank() OVER (PARTITION BY state ORDER BY population_within_3mi DESC) AS state_rank,
    cume_dist() OVER (ORDER BY population_within_3mi) AS share_at_or_below
FROM scored_facilities WHERE is_emerging
