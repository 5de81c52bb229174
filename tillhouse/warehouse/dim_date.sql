SELECT row_number() OVER (ORDER BY sold_on NULLS FIRST) AS date_id, sold_on AS order_date,
       year(sold_on) AS year, month(sold_on) AS month, day(sold_on) AS day, dayname(sold_on) AS day_of_week
FROM extract_sales
GROUP BY sold_on
