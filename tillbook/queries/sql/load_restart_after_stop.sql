WITH ${judged_records},
batches AS (
    SELECT area_id, batch_id, count(*) AS input_rows, count(*) - count(sales) AS nulls, sum(sales) AS total,
        bool_or(faulty) OR count(*) > count(DISTINCT (sales_date, naics_code, kind_of_business))
        OR count(naics_code) > count(DISTINCT (
            sales_date,
            rtrim(lower(strip_accents(naics_code)), ' '),
            rtrim(lower(strip_accents(kind_of_business)), ' ')
        )) FILTER (naics_code IS NOT NULL) AS rejected
    FROM judged_records GROUP BY ALL
),
ranked AS (
    SELECT *, NOT rejected AND batch_id = max(batch_id) OVER (PARTITION BY area_id, rejected) AS published FROM batches
)
SELECT area_id, batch_id,
    CASE WHEN rejected THEN 'rejected' WHEN published THEN 'published' ELSE 'superseded' END AS status, input_rows,
    CASE WHEN published THEN input_rows ELSE 0 END AS target_rows,
    CASE WHEN published THEN nulls ELSE 0 END AS target_null_sales,
    CASE WHEN published THEN total END::DECIMAL(28, 2) AS target_sales
FROM ranked
