WITH ${running_years},
peaks AS (
    SELECT *, max(running) OVER (PARTITION BY area_id, kind_of_business ORDER BY sales_date) AS peak FROM running_years
),
troughs AS (
    SELECT *, ((peak - running) * 100) / (peak * 100) * 100 AS depth_pct FROM peaks WHERE peak > 0 AND running < peak
    QUALIFY row_number() OVER (PARTITION BY area_id, kind_of_business ORDER BY depth_pct DESC, sales_date) = 1
)
SELECT area_id, kind_of_business, min(r.sales_date) FILTER (r.running = peak) AS peak_date, peak AS peak_sales,
    t.sales_date AS trough_date, t.running AS trough_sales, depth_pct,
    min(r.sales_date) FILTER (r.sales_date > t.sales_date AND r.running >= peak) AS recovery_date
FROM troughs t JOIN running_years r USING (area_id, kind_of_business) GROUP BY ALL
