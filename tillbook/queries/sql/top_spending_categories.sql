WITH ${yearly}
SELECT area_id, year, row_number() OVER (w ORDER BY yearly_sales DESC, kind_of_business)::INT AS sales_rank,
    kind_of_business, yearly_sales, yearly_sales / nullif(sum(yearly_sales) OVER w, 0) * 100 AS share_pct
FROM yearly
WHERE kind_of_business NOT IN (
    SELECT kind_of_business FROM categories WHERE category_id IN (SELECT parent_id FROM categories)
)
WINDOW w AS (PARTITION BY area_id, year)
QUALIFY sales_rank <= 5
