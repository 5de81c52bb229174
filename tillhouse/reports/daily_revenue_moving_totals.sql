WITH days AS (
    SELECT city, unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS sold_on
    FROM dated_sales WHERE city IS NOT NULL GROUP BY city
), daily AS (
    SELECT city, sold_on, coalesce(sum(cents), 0) AS cents
    FROM days LEFT JOIN dated_sales USING (city, sold_on) GROUP BY ALL
), active AS (
    SELECT city, d AS sold_on, count(DISTINCT customer_id) AS customers
    FROM (SELECT city, customer_id, sold_on + unnest(range(28))::INTEGER AS d FROM dated_sales) GROUP BY ALL
)
SELECT city, sold_on AS order_date, cents / 100 AS revenue,
       sum(cents) OVER (PARTITION BY city ORDER BY sold_on ROWS 6 PRECEDING) / 100 AS revenue_7d,
       sum(cents) OVER (PARTITION BY city ORDER BY sold_on ROWS 27 PRECEDING) / 100 AS revenue_28d,
       sum(cents) OVER (PARTITION BY city, year(sold_on) ORDER BY sold_on) / 100 AS revenue_ytd,
       coalesce(customers, 0) AS customers_28d
FROM daily LEFT JOIN active USING (city, sold_on)
