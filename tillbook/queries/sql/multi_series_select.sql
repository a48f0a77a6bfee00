SELECT area_id, sales_date, kind_of_business, naics_code, sales
FROM monthly_sales WHERE kind_of_business IN ${pastimes} AND sales IS NOT NULL
ORDER BY area_id, sales_date, kind_of_business, naics_code NULLS FIRST
