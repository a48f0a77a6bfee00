SELECT count(*) AS total_records, min(year) AS earliest_year, max(year) AS latest_year,
    count(DISTINCT kind_of_business) AS business_categories, sum((sales IS NULL)::INT)::BIGINT AS null_sales_records
FROM monthly_sales
