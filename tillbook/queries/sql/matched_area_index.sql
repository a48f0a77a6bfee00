WITH ${series},
links AS (
    SELECT kind_of_business, s.sales_date, count(*) AS matched_areas, sum(s.sales) / sum(p.sales) AS link
    FROM series s JOIN series p USING (area_id, kind_of_business)
    WHERE p.sales_date = s.sales_date - INTERVAL 1 MONTH AND s.sales > 0 AND p.sales > 0 GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY kind_of_business ORDER BY sales_date) AS index_value FROM links
