yearly AS (
    SELECT area_id, kind_of_business, year, sum(sales)::DECIMAL(28, 2) AS yearly_sales,
        count(DISTINCT month)::INT AS months_reported
    FROM monthly_sales WHERE sales IS NOT NULL GROUP BY ALL
)
