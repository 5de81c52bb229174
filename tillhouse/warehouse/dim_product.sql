SELECT row_number() OVER (ORDER BY product NULLS FIRST) AS product_id, product AS product_name,
       ((sum(price) // count(*) + 5000000000000000) // 10000000000000000) / 100 AS avg_price
FROM sales
GROUP BY product
