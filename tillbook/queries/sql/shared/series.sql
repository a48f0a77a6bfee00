series AS (
    SELECT area_id, kind_of_business, sales_date, sum(sales)::DECIMAL(28, 2) AS sales
    FROM monthly_sales WHERE sales IS NOT NULL GROUP BY ALL
)
