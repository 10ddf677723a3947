-- uses: population_by_radius
SELECT 'total_records' AS metric, 'all' AS label, count(*)::DOUBLE AS figure FROM kept_facilities
UNION ALL
SELECT 'mw_reported_pct', 'all', round_even(1000 * count(mw_min) / nullif(count(*), 0), 0) / 10 FROM kept_facilities
UNION ALL
SELECT 'total_population_verified', 'all', coalesce(sum(p0010001), 0) FROM census_blocks
UNION ALL
SELECT 'location_confidence_counts', location_confidence, count(*)
FROM kept_facilities WHERE location_confidence IS NOT NULL GROUP BY location_confidence
UNION ALL
SELECT 'median_pop_' || radius_mi || 'mi_by_pushback', community_pushback, floor(median(population))
FROM population_by_radius JOIN kept_facilities USING (source_row)
WHERE radius_mi <= 3 AND community_pushback IN ('Yes', 'Unknown') GROUP BY radius_mi, community_pushback
