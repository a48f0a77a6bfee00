WITH ${calendar}
SELECT c.area_id, c.kind_of_business, c.sales_date, c.sales, a.sales AS carried_sales,
    coalesce(c.sales, a.sales + (b.sales - a.sales) / date_diff('month', a.sales_date, b.sales_date)
        * date_diff('month', a.sales_date, c.sales_date))::DOUBLE AS interpolated_sales
FROM calendar c
ASOF JOIN series a ON a.area_id = c.area_id AND a.kind_of_business = c.kind_of_business AND c.sales_date >= a.sales_date
ASOF JOIN series b ON b.area_id = c.area_id AND b.kind_of_business = c.kind_of_business AND c.sales_date <= b.sales_date
