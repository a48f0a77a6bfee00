SELECT area_id, sales_date, naics_code, kind_of_business, sales
FROM monthly_sales
WHERE kind_of_business IN ('Ladies'' hat shops', 'Kite, yarn, and puzzle shops', 'x'' OR ''1''=''1')
    AND sales IS NOT NULL
