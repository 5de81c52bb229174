SELECT order_id, customer_id,
       CASE WHEN city IS NOT NULL THEN dense_rank() OVER (ORDER BY city NULLS FIRST) END AS city_id,
       CASE WHEN product IS NOT NULL THEN dense_rank() OVER (ORDER BY product NULLS FIRST) END AS product_id,
       CASE WHEN sold_on IS NOT NULL THEN dense_rank() OVER (ORDER BY sold_on NULLS FIRST) END AS date_id,
       amount, quantity, total_value, order_size
FROM sales
WHERE order_date IS NULL OR sold_on IS NOT NULL
