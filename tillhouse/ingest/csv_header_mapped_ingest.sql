SELECT file_id, order_id, customer_id, product, city, amount, quantity, order_date
FROM csv_sales
WHERE reason IS NULL
