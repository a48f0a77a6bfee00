WITH RECURSIVE ${series},
depths(category_id, depth) AS (
    SELECT category_id, 0 FROM categories WHERE parent_id IS NULL
    UNION ALL SELECT c.category_id, depth + 1 FROM categories c JOIN depths d ON c.parent_id = d.category_id
),
reported AS (SELECT area_id, sales_date, category_id, sales FROM series JOIN categories USING (kind_of_business)),
climbs(area_id, sales_date, category_id, sales, is_own, goes_on) AS (
    SELECT *, true, true FROM reported
    UNION ALL
    SELECT f.area_id, f.sales_date, c.parent_id, f.sales, false, r.sales IS NULL
    FROM climbs f JOIN categories c ON c.category_id = f.category_id
    LEFT JOIN reported r ON r.area_id = f.area_id AND r.sales_date = f.sales_date AND r.category_id = c.parent_id
    WHERE f.goes_on AND c.parent_id IS NOT NULL
)
SELECT area_id, sales_date, category_id, depth, sum(sales) FILTER (is_own)::DECIMAL(28, 2) AS reported_sales,
    sum(sales) FILTER (NOT is_own)::DECIMAL(28, 2) AS children_sales,
    coalesce(reported_sales, children_sales) AS best_sales,
    (reported_sales - children_sales)::DECIMAL(28, 2) AS remainder
FROM climbs JOIN depths USING (category_id) GROUP BY area_id, sales_date, category_id, depth
