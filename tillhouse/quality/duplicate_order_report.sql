SELECT order_id, count(*) AS row_count,
       count(DISTINCT (customer_id, product, city, amount, quantity, order_date)) AS version_count,
       count(DISTINCT batch_id) AS batch_count, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at, version_count > 1 AS conflicting
FROM bronze
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
