WITH figures AS (
    SELECT area_id, c.naics_code AS sector, sales, unnest(['month', 'year']) AS grain,
        unnest([sales_date, make_date(year, 1, 1)]) AS period
    FROM monthly_sales JOIN categories c USING (kind_of_business)
    WHERE sales IS NOT NULL AND c.naics_code IN ('631', '632', '633', '634', '635', '641', '642', '643', '651', '652')
)
SELECT area_id, grain, period,
    sum(sales) FILTER (sector = '631')::DECIMAL(28, 2) AS sector_631,
    sum(sales) FILTER (sector = '632')::DECIMAL(28, 2) AS sector_632,
    sum(sales) FILTER (sector = '633')::DECIMAL(28, 2) AS sector_633,
    sum(sales) FILTER (sector = '634')::DECIMAL(28, 2) AS sector_634,
    sum(sales) FILTER (sector = '635')::DECIMAL(28, 2) AS sector_635,
    sum(sales) FILTER (sector = '641')::DECIMAL(28, 2) AS sector_641,
    sum(sales) FILTER (sector = '642')::DECIMAL(28, 2) AS sector_642,
    sum(sales) FILTER (sector = '643')::DECIMAL(28, 2) AS sector_643,
    sum(sales) FILTER (sector = '651')::DECIMAL(28, 2) AS sector_651,
    sum(sales) FILTER (sector = '652')::DECIMAL(28, 2) AS sector_652
FROM figures GROUP BY ALL
