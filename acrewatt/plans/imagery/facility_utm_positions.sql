-- uses: utm_points
SELECT source_row, crs AS utm_crs, x AS easting, y AS northing,
    CASE WHEN acres > 0 THEN least(8000, greatest(800, 0.9 * sqrt(acres * 4046.86))) ELSE 800 END AS buffer_m
FROM kept_facilities LEFT JOIN (SELECT * FROM utm_points WHERE is_own) USING (source_row)
