SELECT city, quarter_start,
       row_number() OVER (PARTITION BY city, quarter_start ORDER BY sum(cents) DESC, product) AS product_rank,
       product, sum(cents) / 100 AS revenue, sum(quantity)::BIGINT AS units,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY city, quarter_start), 0) AS revenue_share
FROM (SELECT *, date_trunc('quarter', sold_on)::DATE AS quarter_start FROM dated_sales)
WHERE city IS NOT NULL AND product IS NOT NULL
GROUP BY city, quarter_start, product
QUALIFY product_rank <= 3
