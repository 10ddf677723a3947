-- uses: kept_facilities
-- Points 11 miles apart differ by less than 0.003 in the sine of their latitude.
SELECT source_row, p0010001,
    2 * 3958.8 * asin(sqrt(greatest(0, least(1, sin(radians(intptlat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(intptlat)) * sin(radians(intptlon - long) / 2) ^ 2)))) AS distance_mi
FROM kept_facilities
JOIN census_blocks ON sin(radians(intptlat)) BETWEEN sin(radians(lat)) - 0.003 AND sin(radians(lat)) + 0.003
WHERE p0010001 > 0 AND intptlon IS NOT NULL AND distance_mi <= 11
