growth AS (
    SELECT area_id, kind_of_business, first_year, last_year,
        max(yearly_sales) FILTER (year = first_year) AS first_sales,
        max(yearly_sales) FILTER (year = last_year) AS last_sales,
        ((last_sales * 100) / nullif(first_sales * 100, 0) - 1) * 100 AS growth_pct
    FROM (
        SELECT *, min(year) OVER area AS first_year, max(year) OVER area AS last_year
        FROM annual WINDOW area AS (PARTITION BY area_id)
    )
    GROUP BY area_id, kind_of_business, first_year, last_year
)
