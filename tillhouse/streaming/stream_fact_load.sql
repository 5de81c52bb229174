SELECT order_id, customer_id, city_id, product_id, date_id, amount, quantity, total_value, order_size
FROM sales
LEFT JOIN (SELECT city, rank() OVER (ORDER BY city NULLS LAST) AS city_id
           FROM extract_sales GROUP BY city) USING (city)
LEFT JOIN (SELECT product, rank() OVER (ORDER BY product NULLS LAST) AS product_id
           FROM extract_sales GROUP BY product) USING (product)
LEFT JOIN (SELECT sold_on, rank() OVER (ORDER BY sold_on NULLS LAST) AS date_id
           FROM extract_sales GROUP BY sold_on) USING (sold_on)
