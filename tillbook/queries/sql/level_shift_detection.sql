WITH ${series},
candidates AS (
    SELECT area_id, kind_of_business, sales_date AS shift_date,
        sum(sales) OVER earlier::DECIMAL(28, 2) AS before_sales, sum(sales) OVER later::DECIMAL(28, 2) AS after_sales
    FROM series WHERE sales > 0
    WINDOW w AS (PARTITION BY area_id, kind_of_business ORDER BY sales_date),
        earlier AS (w RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING),
        later AS (w RANGE BETWEEN CURRENT ROW AND INTERVAL 11 MONTH FOLLOWING)
    QUALIFY count(*) OVER earlier = 12 AND count(*) OVER later = 12
),
rated AS (
    SELECT *, (greatest(before_sales, after_sales) * 100) / (least(before_sales, after_sales) * 100) AS strength
    FROM candidates
)
SELECT * EXCLUDE (strength), after_sales / before_sales AS shift_factor
FROM rated WHERE strength >= 1.25
QUALIFY row_number() OVER (PARTITION BY area_id, kind_of_business ORDER BY strength DESC, shift_date) = 1
