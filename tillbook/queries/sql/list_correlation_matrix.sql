WITH ${series},
${list_entries},
listed AS (FROM series JOIN list_entries USING (kind_of_business)),
members AS (SELECT DISTINCT list_name, area_id, kind_of_business FROM listed),
pairs AS (
    SELECT list_name, area_id, a.kind_of_business AS label_a, b.kind_of_business AS label_b
    FROM members a JOIN members b USING (list_name, area_id) WHERE label_a < label_b
),
shared AS (
    SELECT list_name, area_id, a.kind_of_business AS label_a, b.kind_of_business AS label_b, count(*) AS months,
        nullif(corr(a.sales, b.sales), 'nan') AS correlation
    FROM listed a JOIN listed b USING (list_name, area_id, sales_date) WHERE label_a < label_b GROUP BY ALL
)
SELECT pairs.*, coalesce(months, 0) AS shared_months, correlation
FROM pairs LEFT JOIN shared USING (list_name, area_id, label_a, label_b)
