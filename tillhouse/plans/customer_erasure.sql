SELECT unnest(['silver', 'star']) AS layer, order_id, customer_id, product, city, amount, quantity,
       sold_on AS order_date, total_value
FROM sales ANTI JOIN erasure_requests USING (customer_id)
