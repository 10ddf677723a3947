-- uses: kept_facilities
SELECT state, status, count(*) AS facilities, count(mw_min) AS with_capacity,
    sum(mw_min) AS mw_min_total, sum(mw_max) AS mw_max_total
FROM kept_facilities
GROUP BY state, status
