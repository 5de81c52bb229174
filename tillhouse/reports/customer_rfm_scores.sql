WITH customers AS (
    SELECT customer_id, max(max(sold_on)) OVER () - max(sold_on) AS recency_days, count(DISTINCT sold_on) AS frequency,
           sum(cents) AS cents, count(*) OVER () AS n
    FROM customer_sales GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, cents / 100 AS monetary,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS f_score,
       1 + 5 * (rank() OVER (ORDER BY cents) - 1) // n AS m_score
FROM customers
