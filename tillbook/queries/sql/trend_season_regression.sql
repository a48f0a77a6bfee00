WITH ${series},
points AS (
    SELECT area_id, kind_of_business, month(sales_date) AS month, year(sales_date) * 12 + month AS x, ln(sales) AS y
    FROM series WHERE sales > 0
),
centred AS (
    SELECT *, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, count(*) OVER w AS years
    FROM points WINDOW w AS (PARTITION BY area_id, kind_of_business, month)
),
fitted AS (
    SELECT *, sum(dx * dy) OVER w / sum(dx * dx) OVER w AS slope, (y - dy) - slope * (x - dx) AS intercept
    FROM centred WINDOW w AS (PARTITION BY area_id, kind_of_business)
)
SELECT area_id, kind_of_business, count(*)::INT AS observations, exp(12 * any_value(slope)) AS yearly_factor,
    exp(max(intercept) - min(intercept)) AS seasonal_swing, exp(sqrt(avg((dy - slope * dx) ** 2))) AS error_factor
FROM fitted GROUP BY ALL HAVING count(DISTINCT month) = 12 AND min(years) >= 2
