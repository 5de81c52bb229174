SELECT order_id, customer_id, product, city, amount, quantity, total_value, order_size, sold_on AS order_date
FROM extract_sales
