SELECT order_id, b.batch_id, b.ingested_at, c.change_id, c.change_type, c.changed_at,
       c.quantity - b.quantity AS quantity_delta
FROM bronze b JOIN changes c USING (order_id)
WHERE c.changed_at BETWEEN b.ingested_at AND b.ingested_at + INTERVAL 168 HOUR
