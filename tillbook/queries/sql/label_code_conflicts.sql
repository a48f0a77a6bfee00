SELECT area_id, kind_of_business, sales_date, count(*) AS code_count, count(naics_code) < count(*) AS has_null_code,
    min(naics_code) AS first_code, max(naics_code) AS last_code, sum(sales)::DECIMAL(28, 2) AS total_sales
FROM monthly_sales WHERE sales IS NOT NULL GROUP BY ALL HAVING count(*) > 1
