SELECT year, count(*) AS row_count, count(DISTINCT area_id) AS areas, count(DISTINCT kind_of_business) AS labels,
    count(*) - count(sales) AS null_sales, min(sales_date) AS first_date, max(sales_date) AS last_date,
    sum(sales)::DECIMAL(28, 2) AS control_sum
FROM monthly_sales GROUP BY year
