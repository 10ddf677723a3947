-- uses: kept_export_lines, export_series
WITH wanted AS (
    SELECT exported_at, state FROM export_series, (SELECT DISTINCT state FROM kept_export_lines WHERE state IS NOT NULL)
)
SELECT exported_at, state, count(export_row) AS facilities, count(*) FILTER (is_emerging) AS emerging,
    count(*) FILTER (status = 'Operating') AS operating, coalesce(sum(mw_min) FILTER (is_emerging), 0) AS emerging_mw,
    facilities - lag(facilities) OVER (PARTITION BY state ORDER BY exported_at) AS facilities_change
FROM wanted LEFT JOIN kept_export_lines USING (exported_at, state) GROUP BY exported_at, state
