WITH ${latest_revisions},
figures AS (
    SELECT area_id, kind_of_business, year(sales_date)::SMALLINT AS year,
        CASE WHEN created_at IS NULL OR published_at > created_at THEN r.sales ELSE m.sales END AS sales
    FROM (SELECT *, [naics_code] AS code FROM monthly_sales) m
    FULL JOIN (SELECT *, [naics_code] AS code FROM latest_revisions) r
        USING (area_id, sales_date, code, kind_of_business)
)
SELECT area_id, kind_of_business, year, sum(sales)::DECIMAL(28, 2) AS yearly_sales, count(*) AS value_count
FROM figures WHERE sales IS NOT NULL GROUP BY ALL
