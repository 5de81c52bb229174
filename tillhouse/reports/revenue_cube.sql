SELECT grouping(year, city, product) AS rollup_level, year, city, product, sum(cents) / 100 AS revenue,
       sum(quantity)::BIGINT AS units, count(*) AS sale_count, count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(sold_on) AS year FROM sales)
GROUP BY CUBE (year, city, product)
HAVING count(*) > 0
