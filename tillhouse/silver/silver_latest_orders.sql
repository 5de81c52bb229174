SELECT order_id, customer_id, product, city, amount, quantity, order_date, total_value, order_size,
       count(*) OVER (PARTITION BY order_id) - 1 AS superseded_rows
FROM sales
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, batch_id DESC, amount DESC, quantity DESC, order_date DESC NULLS LAST,
             customer_id DESC NULLS LAST, product DESC NULLS LAST, raw_city DESC NULLS LAST) = 1
