SELECT area_id, year,
    sum(sales) FILTER (kind_of_business = 'Atlas shops')::DECIMAL(28, 2) AS "Atlas shops",
    sum(sales) FILTER (kind_of_business = 'Canoe outfitters')::DECIMAL(28, 2) AS "Canoe outfitters",
    sum(sales) FILTER (kind_of_business = 'Kite, yarn, and puzzle shops')::DECIMAL(28, 2)
        AS "Kite, yarn, and puzzle shops"
FROM monthly_sales WHERE kind_of_business IN ${pastimes} AND sales IS NOT NULL GROUP BY ALL
