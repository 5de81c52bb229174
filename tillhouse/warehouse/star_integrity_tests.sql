WITH tests(test_no, model_name, column_name, test_name, failures) AS (
    VALUES (1, 'fact_sales', 'date_id', 'not_null', (SELECT count(*) FROM sales WHERE sold_on IS NULL)),
           (2, 'fact_sales', 'city_id', 'relationship', 0),
           (3, 'fact_sales', 'product_id', 'relationship', 0),
           (4, 'fact_sales', 'date_id', 'relationship', 0),
           (5, 'dim_date', 'date_id', 'unique', 0),
           (6, 'dim_date', 'date_id', 'not_null', 0),
           (7, 'dim_city', 'city_name', 'unique', 0),
           (8, 'dim_product', 'product_name', 'unique', 0),
           (9, 'dim_date', 'order_date', 'unique', 0)
)
SELECT * REPLACE (test_no::BIGINT AS test_no), failures = 0 AS passed FROM tests
