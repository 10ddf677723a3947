-- uses: kept_facilities
SELECT * EXCLUDE (acres, status_group) FROM kept_facilities
