WITH names(column_name, place) AS (
    SELECT unnest(['order_id', 'customer_id', 'amount', 'quantity', 'product', 'city', 'order_date']),
           unnest(range(1, 8))
), cells AS (
    SELECT *, count(text) OVER (PARTITION BY place, text) AS copies
    FROM (SELECT
           unnest(range(1, 8)) AS place,
                 unnest([order_id::VARCHAR, customer_id::VARCHAR, if(amount = 0, 0, amount)::VARCHAR,
                         quantity::VARCHAR, product, city, order_date]) AS text,
                 unnest([order_id, customer_id, amount, quantity]::DOUBLE[]) AS number
          FROM bronze)
)
SELECT column_name, count(copies) AS row_count, count(copies) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, coalesce(max(copies), 0) AS top_count,
       min(number) AS min_value, max(number) AS max_value,
       min(length(text)) FILTER (place > 4) AS min_length, max(length(text)) FILTER (place > 4) AS max_length
FROM names LEFT JOIN cells USING (place)
GROUP BY column_name
