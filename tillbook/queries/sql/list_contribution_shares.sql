WITH ${series},
${list_entries},
shares AS (
    SELECT list_name, series.*,
        sum(sales) OVER (PARTITION BY list_name, area_id, sales_date)::DECIMAL(28, 2) AS combined_sales,
        sales / nullif(combined_sales, 0) * 100 AS share_pct
    FROM series JOIN list_entries USING (kind_of_business)
)
SELECT *, avg(share_pct) OVER (PARTITION BY list_name, area_id, kind_of_business) AS avg_share_pct FROM shares
