${series},
running_years AS (
    SELECT area_id, kind_of_business, sales_date, sum(sales) OVER w::DECIMAL(28, 2) AS running
    FROM series
    WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date RANGE INTERVAL 11 MONTH PRECEDING)
    QUALIFY count(*) OVER w = 12
)
