WITH customers AS (
    SELECT sum(cents) AS cents,
           1 + 10 * (row_number() OVER (ORDER BY sum(cents) DESC, customer_id) - 1) // count(*) OVER () AS decile
    FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT decile, count(*) AS customers, sum(cents) / 100 AS revenue, min(cents) / 100 AS min_revenue,
       max(cents) / 100 AS max_revenue,
       sum(sum(cents)) OVER (ORDER BY decile) / nullif(sum(sum(cents)) OVER (), 0) AS cumulative_share
FROM customers
GROUP BY decile
