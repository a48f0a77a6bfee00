WITH ${series},
shares AS (
    SELECT *, sales / nullif(sum(sales) OVER (PARTITION BY area_id, sales_date), 0) * 100 AS share_pct
    FROM series WHERE kind_of_business IN ${hats}
)
SELECT area_id, kind_of_business, round_even(avg(share_pct), 2) AS avg_share_pct FROM shares GROUP BY ALL
