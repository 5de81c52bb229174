SELECT sold_on AS order_date, origin, count(*) AS row_count, sum(cents) / 100 AS revenue
FROM (SELECT * FROM extract_sales WHERE sold_on IS NOT NULL
      UNION ALL
      SELECT * FROM sales ANTI JOIN (SELECT DISTINCT sold_on FROM extract_sales) USING (sold_on))
GROUP BY sold_on, origin
