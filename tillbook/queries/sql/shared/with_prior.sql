${series},
with_prior AS (
    SELECT s.*, p.sales AS prior_sales
    FROM series s LEFT JOIN series p
        ON p.area_id = s.area_id AND p.kind_of_business = s.kind_of_business
        AND p.sales_date = s.sales_date - INTERVAL 12 MONTH
)
