-- uses: population_by_radius
WITH compared AS (
    SELECT radius_mi, population, community_pushback = 'Yes' AS is_contested,
        count(*) OVER (PARTITION BY radius_mi, population) AS tied
    FROM population_by_radius JOIN kept_facilities USING (source_row) WHERE community_pushback IN ('Yes', 'Unknown')
), duels AS (
    SELECT radius_mi, avg((1 + sign(a.population - b.population)) / 2) AS won, count(*) AS pairs
    FROM compared a JOIN compared b USING (radius_mi) WHERE a.is_contested AND NOT b.is_contested GROUP BY radius_mi
)
SELECT radius_mi, count(*) FILTER (is_contested) AS contested,
    count(*) FILTER (NOT is_contested) AS of_unknown_reception, won AS share_more_populous,
    (won - 0.5) * pairs
        / nullif(sqrt(pairs / 12 * (count(*) + 1 - sum(tied * tied - 1) / count(*) / (count(*) - 1))), 0) AS z_score
FROM compared LEFT JOIN duels USING (radius_mi) GROUP BY radius_mi, won, pairs
