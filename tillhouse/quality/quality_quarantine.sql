SELECT order_id, customer_id, product, city, amount, quantity, order_date, batch_id, failed AS failed_checks
FROM checked_bronze
WHERE len(failed) > 0
