WITH loads AS (
    SELECT *, min(run_no) OVER (PARTITION BY city) AS city_run, min(run_no) OVER (PARTITION BY product) AS product_run,
           min(run_no) OVER (PARTITION BY sold_on) AS date_run
    FROM (SELECT *, if(ingested_at < '2025-01-01', 1, 2)::BIGINT AS run_no FROM sales)
)
SELECT order_id, customer_id,
       if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city IS NULL, city_run, city)) AS city_id,
       if(product IS NULL, NULL, dense_rank() OVER (ORDER BY product IS NULL, product_run, product)) AS product_id,
       if(sold_on IS NULL, NULL, dense_rank() OVER (ORDER BY sold_on IS NULL, date_run, sold_on)) AS date_id,
       amount, quantity, total_value, order_size, run_no
FROM loads
