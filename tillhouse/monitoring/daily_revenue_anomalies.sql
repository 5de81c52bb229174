WITH daily AS (
    SELECT city, sold_on, sum(cents)::DOUBLE AS taken,
           median(sum(cents)::DOUBLE) OVER (PARTITION BY city, isodow(sold_on)) AS usual
    FROM dated_sales WHERE city IS NOT NULL GROUP BY city, sold_on
), judged AS (
    SELECT *, median(abs(taken - usual)) OVER weekday AS deviation, count(*) OVER weekday AS days
    FROM daily WINDOW weekday AS (PARTITION BY city, isodow(sold_on))
)
SELECT city, sold_on AS order_date, taken / 100 AS revenue, usual / 100 AS usual_revenue, deviation / 100 AS spread,
       (taken - usual) / deviation AS score
FROM judged
WHERE days >= 8 AND deviation > 0 AND abs(taken - usual) > 5 * deviation
