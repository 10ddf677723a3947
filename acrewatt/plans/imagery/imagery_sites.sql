-- uses: kept_facilities
SELECT source_row, facility_name, state,
    replace(replace(concat(state, '_', facility_name), ' ', '_'), '/', '-') AS slug,
    lat, long AS lon, acres, least(8000, greatest(800, 0.9 * sqrt(acres * 4046.86))) AS buffer_m,
    CASE WHEN lat BETWEEN -80 AND 84 AND abs(long) <= 180
        THEN printf('EPSG:%d%02d', if(lat >= 0, 326, 327), floor((long + 180) / 6)::INT + 1) END AS utm_crs,
    lon - buffer_m / 111000 AS minx, lat - buffer_m / 111000 AS miny,
    lon + buffer_m / 111000 AS maxx, lat + buffer_m / 111000 AS maxy
FROM kept_facilities
WHERE status IN ('Operating', 'Approved/Permitted/Under construction', 'Expanding')
    AND location_confidence = 'High' AND acres >= 100
QUALIFY source_row = min(source_row) OVER (PARTITION BY facility_name, state)
