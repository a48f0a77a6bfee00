WITH selected AS (
    FROM monthly_sales WHERE sales IS NOT NULL AND (kind_of_business = ${total} OR kind_of_business IN ${pastimes})
),
${unambiguous},
annual AS (
    SELECT area_id, kind_of_business, year, sum(sales)::DECIMAL(28, 2) AS yearly_sales
    FROM unambiguous WHERE kind_of_business IN ${pastimes} GROUP BY ALL
),
${growth}
SELECT area_id, CASE WHEN kind_of_business = ${total} THEN 'total' ELSE 'monthly' END AS report,
    sales_date AS period, kind_of_business, sales::DECIMAL(28, 2) AS sales,
    CASE WHEN report = 'total' AND count(*) OVER w = 12 THEN sum(sales) OVER w / 12 END AS rolling_12,
    NULL::DOUBLE AS growth_pct
FROM unambiguous WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date ROWS 11 PRECEDING)
UNION ALL SELECT area_id, 'annual', make_date(year, 1, 1), kind_of_business, yearly_sales, NULL, NULL FROM annual
UNION ALL SELECT area_id, 'growth', make_date(last_year, 1, 1), kind_of_business, NULL, NULL, growth_pct FROM growth
