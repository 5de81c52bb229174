SELECT batch_id, count(*) AS row_count,
       count(*) FILTER ('null_order_id' IN failed) AS null_order_id,
       count(*) FILTER (copies_in_batch > 1) AS duplicate_order_id,
       count(*) FILTER ('null_amount' IN failed) AS null_amount,
       count(*) FILTER ('nonpositive_amount' IN failed) AS nonpositive_amount,
       count(*) FILTER ('nonpositive_quantity' IN failed) AS nonpositive_quantity,
       count(*) FILTER ('unknown_city' IN failed) AS unknown_city,
       count(*) FILTER ('unknown_product' IN failed) AS unknown_product,
       bool_and(copies_in_batch <= 1 AND failed IN ([], ['duplicate_order_id'])) AS passed
FROM (SELECT *, count(order_id) OVER (PARTITION BY batch_id, order_id) AS copies_in_batch FROM checked_bronze)
GROUP BY batch_id
