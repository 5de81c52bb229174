SELECT order_id, customer_id, product, city, amount, quantity, order_date, change_id, changed_at
FROM deciding_changes
WHERE change_type <> 'delete'
