WITH dump AS (
    SELECT * FROM source_rows WHERE origin = 'extract'
), compared AS (
    SELECT order_id, list_filter([
               if(b.customer_id IS NOT DISTINCT FROM e.customer_id, 'customer_id', NULL),
               if(b.product IS NOT DISTINCT FROM e.product, 'product', NULL),
               if(b.city IS NOT DISTINCT FROM e.city, 'city', NULL),
               if(b.amount IS NOT DISTINCT FROM e.amount, 'amount', NULL),
               if(b.quantity IS NOT DISTINCT FROM e.quantity, 'quantity', NULL),
               if(b.order_date IS NOT DISTINCT FROM e.order_date, 'order_date', NULL)
           ], lambda name: name IS NOT NULL) AS agreeing
    FROM bronze b JOIN dump e USING (order_id)
), different AS (
    SELECT order_id, count(*) AS bronze_rows, flatten(list(agreeing)) AS agreeing
    FROM compared GROUP BY order_id HAVING max(len(compared.agreeing)) < 6
)
SELECT order_id, 'different' AS status, bronze_rows,
       list_filter(['customer_id', 'product', 'city', 'amount', 'quantity', 'order_date'],
                   lambda name: NOT list_contains(agreeing, name)) AS differing_columns
FROM different
UNION ALL
SELECT order_id, 'missing_in_bronze', 0, [] FROM dump ANTI JOIN bronze USING (order_id)
UNION ALL
SELECT order_id, 'missing_in_extract', count(*), []
FROM bronze ANTI JOIN dump USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING bool_or(sold_on BETWEEN (SELECT min(sold_on) FROM dump) AND (SELECT max(sold_on) FROM dump))
