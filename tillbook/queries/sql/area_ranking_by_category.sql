WITH ${yearly}
SELECT * EXCLUDE (months_reported), count(*) OVER peers AS peer_count,
    rank() OVER (peers ORDER BY yearly_sales DESC) AS sales_rank,
    100 * cume_dist() OVER (peers ORDER BY yearly_sales) AS percentile,
    median(yearly_sales::DOUBLE) OVER peers AS median_sales
FROM yearly WHERE months_reported = 12 WINDOW peers AS (PARTITION BY kind_of_business, year)
