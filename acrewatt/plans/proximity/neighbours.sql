-- uses: populated_groups
SELECT * FROM populated_groups WHERE population > 0 AND centroid_lat IS NOT NULL
