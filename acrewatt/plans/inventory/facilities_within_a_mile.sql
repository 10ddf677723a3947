-- uses: kept_facilities
-- Every ordered pair, each facility with itself included.
SELECT a.source_row AS one, b.source_row AS other,
    2 * 3958.8 * asin(sqrt(greatest(0, least(1, sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.long - a.long) / 2) ^ 2)))) AS distance_mi
FROM kept_facilities a, kept_facilities b
WHERE distance_mi <= 1
