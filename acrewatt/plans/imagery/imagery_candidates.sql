-- uses: imagery_sites
SELECT (row_number() OVER (ORDER BY acres DESC, source_row))::INT AS site_rank, source_row, facility_name, state, city,
    status, acres AS property_size_acres_num, mw, date_updated, lat, long
FROM kept_facilities SEMI JOIN imagery_sites USING (source_row)
QUALIFY site_rank <= 9
