WITH members AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM customer_sales GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(cents) / 100 AS revenue
FROM customer_sales JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
