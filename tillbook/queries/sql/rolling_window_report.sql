WITH selected AS (FROM monthly_sales WHERE sales IS NOT NULL AND kind_of_business IN ${essentials}),
${unambiguous},
chosen AS (FROM unambiguous QUALIFY count(DISTINCT kind_of_business) OVER (PARTITION BY area_id) = 2),
${aligned_means}
SELECT area_id, sales_date, kind_of_business, sales, mean_3, mean_6, mean_12,
    sum(sales) OVER (PARTITION BY area_id, kind_of_business, year(sales_date))::DECIMAL(28, 2) AS yearly_sales
FROM aligned_means
