SELECT DISTINCT order_id, customer_id, product, city, amount, quantity, order_date
FROM bronze WHERE order_id IS NOT NULL
UNION ALL
SELECT order_id, customer_id, product, city, amount, quantity, order_date
FROM bronze WHERE order_id IS NULL
