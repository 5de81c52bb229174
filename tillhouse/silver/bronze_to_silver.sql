SELECT order_id, customer_id, product, city, amount, quantity, order_date, total_value, order_size
FROM sales
