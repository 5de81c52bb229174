SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST) AS customer_key, customer_id,
       min(sold_on) AS first_order_date, max(sold_on) AS last_order_date, count(*) AS sale_count,
       sum(cents) / 100 AS revenue
FROM sales
GROUP BY customer_id
