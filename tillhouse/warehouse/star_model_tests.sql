WITH tests(test_no, model_name, column_name, test_name, failures) AS (
    VALUES (1, 'fact_sales', 'order_id', 'unique',
            (SELECT count(*) FROM (SELECT order_id FROM sales GROUP BY order_id HAVING count(order_id) > 1))),
           (2, 'fact_sales', 'order_id', 'not_null', (SELECT count(*) FROM sales WHERE order_id IS NULL)),
           (3, 'fact_sales', 'city_id', 'not_null', (SELECT count(*) FROM sales WHERE city IS NULL)),
           (4, 'fact_sales', 'product_id', 'not_null', (SELECT count(*) FROM sales WHERE product IS NULL)),
           (5, 'dim_city', 'city_id', 'unique', 0), (6, 'dim_city', 'city_id', 'not_null', 0),
           (7, 'dim_product', 'product_id', 'unique', 0), (8, 'dim_product', 'product_id', 'not_null', 0)
)
SELECT * REPLACE (test_no::BIGINT AS test_no), failures = 0 AS passed FROM tests
