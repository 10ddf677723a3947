-- uses: all_sites_manifest
SELECT source_row, facility_name, state, slug, year(make_timestamp(epoch_us(before_date)))::VARCHAR AS before_year,
    year(make_timestamp(epoch_us(after_date)))::VARCHAR AS after_year, count(*) OVER () AS pairs_total
FROM all_sites_manifest WHERE before_status LIKE 'ok%' AND after_status LIKE 'ok%'
