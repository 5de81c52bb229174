WITH safe AS (
    SELECT * FROM (SELECT * FROM near_names
                   QUALIFY rank() OVER (PARTITION BY column_name, raw_value ORDER BY distance) = 1)
    QUALIFY count(*) OVER (PARTITION BY column_name, raw_value) = 1 AND 2 * distance < length(suggestion)
)
SELECT order_id, customer_id, coalesce(p.suggestion, product) AS product, coalesce(c.suggestion, city) AS city,
       amount, quantity, order_date, batch_id, ingested_at,
       p.raw_value AS misspelt_product, c.raw_value AS misspelt_city
FROM checked_bronze
LEFT JOIN (FROM safe WHERE column_name = 'product') p ON p.raw_value = product
LEFT JOIN (FROM safe WHERE column_name = 'city') c ON c.raw_value = city
WHERE len(failed) > 0 AND len(failed) = (p.raw_value IS NOT NULL)::INT + (c.raw_value IS NOT NULL)::INT
