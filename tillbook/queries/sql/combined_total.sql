SELECT area_id, sales_date, sum(sales)::DECIMAL(28, 2) AS combined_sales
FROM monthly_sales WHERE kind_of_business IN ${hats} AND sales IS NOT NULL GROUP BY ALL
