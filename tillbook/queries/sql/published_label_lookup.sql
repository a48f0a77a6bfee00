SELECT list_name, sales_id, area_id, sales_date, naics_code, s.kind_of_business, sales,
    bool_or(s.kind_of_business = l.kind_of_business) AS exact_match
FROM monthly_sales s
JOIN label_lists l
    ON rtrim(lower(strip_accents(s.kind_of_business)), ' ') = rtrim(lower(strip_accents(l.kind_of_business)), ' ')
WHERE sales IS NOT NULL
GROUP BY ALL
