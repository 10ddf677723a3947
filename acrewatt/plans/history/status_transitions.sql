-- uses: facility_status_history
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS share_of_exits,
    median((epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 86400e6) AS median_days
FROM facility_status_history a
JOIN facility_status_history b ON a.valid_to = b.valid_from
    AND a.facility_name IS NOT DISTINCT FROM b.facility_name AND a.state IS NOT DISTINCT FROM b.state
GROUP BY a.status, b.status
