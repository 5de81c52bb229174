SELECT city, dayname(sold_on) AS day_of_week,
       count(*) FILTER (quantity = 1) AS single_sales, count(*) FILTER (quantity IN (2, 3)) AS medium_sales,
       count(*) FILTER (quantity >= 4) AS bulk_sales, sum(if(quantity = 1, cents, 0)) / 100 AS single_revenue,
       sum(if(quantity IN (2, 3), cents, 0)) / 100 AS medium_revenue,
       sum(if(quantity >= 4, cents, 0)) / 100 AS bulk_revenue
FROM dated_sales
GROUP BY city, day_of_week
