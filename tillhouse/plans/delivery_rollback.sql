WITH versions AS (
    SELECT *, date_trunc('month', completed_at) = DATE '2025-11-01' AS is_withdrawn,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY ingested_at DESC, batch_id DESC, amount DESC, quantity DESC,
                                       order_date DESC, customer_id DESC, product DESC, raw_city DESC) AS age
    FROM sales JOIN deliveries USING (batch_id)
    WHERE order_id IS NOT NULL
)
SELECT order_id, batch_id, customer_id, product, city, amount, quantity, sold_on AS order_date, total_value,
       age > 1 AS restored
FROM versions
WHERE NOT is_withdrawn
QUALIFY age = min(age) OVER (PARTITION BY order_id)
