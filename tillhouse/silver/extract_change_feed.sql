WITH delivered AS (
    SELECT * FROM bronze WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, batch_id DESC, amount DESC,
                               quantity DESC, order_date DESC, customer_id DESC, product DESC, city DESC) = 1
), dumped AS (
    SELECT * FROM source_rows WHERE origin = 'extract'
), differences AS (
    SELECT if(order_id IN (SELECT order_id FROM delivered), 'update', 'insert') AS change_type, *
    FROM (SELECT order_id, customer_id, product, city, amount, quantity, order_date FROM dumped
          EXCEPT SELECT order_id, customer_id, product, city, amount, quantity, order_date FROM delivered)
    UNION ALL BY NAME
    SELECT 'delete' AS change_type, order_id FROM delivered ANTI JOIN dumped USING (order_id)
    WHERE sold_on BETWEEN (SELECT min(sold_on) FROM dumped) AND (SELECT max(sold_on) FROM dumped)
)
SELECT (SELECT coalesce(max(change_id), 0) FROM changes) + row_number() OVER (ORDER BY order_id) AS change_id,
       change_type,
       (SELECT coalesce(max(coalesce(changed_at, ingested_at)), '1970-01-01') FROM source_rows) AS changed_at,
       * EXCLUDE (change_type)
FROM differences
