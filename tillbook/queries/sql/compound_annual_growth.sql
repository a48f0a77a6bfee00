WITH ${yearly}
SELECT area_id, kind_of_business, count(*)::INT AS complete_years, min(year) AS first_year, max(year) AS last_year,
    first(yearly_sales ORDER BY year) AS first_sales, last(yearly_sales ORDER BY year) AS last_sales,
    CASE WHEN first_sales > 0 AND last_sales > 0
        THEN (pow(last_sales / first_sales, 1 / (last_year - first_year)) - 1) * 100 END AS growth_pct
FROM yearly WHERE months_reported = 12 GROUP BY area_id, kind_of_business HAVING count(*) > 1
