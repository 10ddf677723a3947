-- Semi-major axis, flattening, eccentricity, third flattening, and the scale of the equal-area projection.
SELECT 6378137::DOUBLE AS a, 1 / 298.257223563::DOUBLE AS f, sqrt(f * (2 - f)) AS e, f / (2 - f) AS n,
    cos(pi() / 6) / sqrt(1 - e * e / 4) AS k0
