-- uses: scored_facilities
SELECT source_row, facility_name, state, lat, long, COLUMNS('_within_') FROM scored_facilities
