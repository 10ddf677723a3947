-- uses: scored_facilities
SELECT source_row, 'Point' AS geometry_type, long AS lon, lat, facility_name AS name, state, city, status,
    is_emerging IS true AS is_emerging, location_confidence, operator_name AS operator, mw_min, mw_max,
    property_size_acres AS acres, community_pushback, resistance_status, petition_url,
    population_within_1mi AS pop_1mi, population_within_3mi AS pop_3mi,
    population_within_5mi AS pop_5mi, population_within_10mi AS pop_10mi
FROM scored_facilities
