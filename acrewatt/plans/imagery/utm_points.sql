-- uses: scene_candidates, clear_scenes_of_sites, wgs84
-- Each facility in its own zone and in those of the clear scenes over it, by Krueger's series to sixth order.
WITH own AS (
    SELECT source_row, printf('EPSG:%d%02d', if(lat >= 0, 326, 327), floor((long + 180) / 6)::INT + 1) AS crs
    FROM kept_facilities WHERE lat BETWEEN -80 AND 84 AND abs(long) <= 180
), wanted AS (
    SELECT *, true AS is_own FROM own
    UNION
    SELECT source_row, crs, false FROM clear_scenes_of_sites JOIN catalog_scenes USING (scene_id) WHERE is_utm
), conformal AS (
    SELECT wanted.*, radians(long - (6 * try_cast(crs[9:] AS INT) - 183)) AS turn,
        sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
        atan2(t, cos(turn)) AS xi, asinh(sin(turn) / sqrt(t * t + cos(turn) ^ 2)) AS eta,
        0.9996 * a / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64 + n ^ 6 / 256) AS radius,
        [8.377318206244698e-4, 7.608527773572307e-7, 1.197645503329453e-9,
            2.429170607201359e-12, 5.711757677865804e-15, 1.491117731258390e-17] AS alphas
    FROM wanted JOIN kept_facilities USING (source_row), wgs84
)
SELECT source_row, crs, is_own,
    500000 + radius * (eta + list_sum([alphas[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 7)])) AS x,
    if(crs[8] = '7', 1e7, 0)
        + radius * (xi + list_sum([alphas[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 7)])) AS y
FROM conformal
