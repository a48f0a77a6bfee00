WITH selected AS (FROM monthly_sales WHERE sales IS NOT NULL AND kind_of_business IN ${hats}),
${unambiguous},
chosen AS (FROM unambiguous QUALIFY count(DISTINCT kind_of_business) OVER (PARTITION BY area_id) = 2),
${aligned},
figures AS (
    SELECT area_id, sales_date, kind_of_business, sales,
        (sales / nullif(lag(sales) OVER (PARTITION BY area_id, kind_of_business ORDER BY sales_date), 0) - 1) * 100
            AS change_pct,
        sales / nullif(sum(sales) OVER (PARTITION BY area_id, sales_date), 0) * 100 AS share_pct
    FROM aligned
),
correlations AS (
    SELECT area_id, round_even(nullif(corr(a.sales, b.sales), 'nan'), 3) AS correlation
    FROM chosen a JOIN chosen b USING (area_id, sales_date) WHERE a.kind_of_business < b.kind_of_business GROUP BY ALL
)
SELECT figures.*, round_even(avg(share_pct) OVER (PARTITION BY area_id, kind_of_business), 2) AS avg_share_pct,
    correlation
FROM figures LEFT JOIN correlations USING (area_id)
