SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY sales_date, sales_id)::INT AS row_no, sales_date, sales
FROM monthly_sales WHERE kind_of_business = ${total} AND sales IS NOT NULL
QUALIFY row_no <= 5
