WITH averages AS (
    SELECT product, (sum(price) // count(*) + 5000000000000000) // 10000000000000000 AS average_cents
    FROM extract_sales GROUP BY product
)
SELECT year(sold_on) AS year, month(sold_on) AS month, city AS city_name, count(*) AS sale_count,
       sum(quantity)::BIGINT AS units, sum(cents) / 100 AS revenue,
       sum(cents) FILTER (product IS NOT NULL) / nullif(sum(average_cents * quantity), 0) AS price_index
FROM extract_sales LEFT JOIN averages USING (product)
GROUP BY ALL
