WITH RECURSIVE pieces AS MATERIALIZED (
    SELECT area_id, naics_code, kind_of_business, min(sales_date) AS first_date, max(sales_date) AS last_date,
        rtrim(lower(strip_accents(kind_of_business)), ' ') AS fold, min(sales_id) AS id
    FROM monthly_sales GROUP BY ALL
),
links AS (
    SELECT a.id, b.id AS other FROM pieces a JOIN pieces b USING (area_id, naics_code)
    UNION SELECT a.id, b.id FROM pieces a JOIN pieces b USING (area_id, fold)
),
reach(id, other) AS (FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON l.id = r.other)
SELECT p.area_id, p.naics_code, p.kind_of_business, p.first_date, p.last_date,
    first(o.kind_of_business ORDER BY o.last_date DESC, o.kind_of_business) AS lineage_label, count(*) AS lineage_size
FROM pieces p JOIN reach r USING (id) JOIN pieces o ON o.id = r.other GROUP BY ALL
