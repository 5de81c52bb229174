WITH active AS (
    SELECT customer_id, order_month, min(order_month) OVER (PARTITION BY customer_id) AS first_month
    FROM customer_sales GROUP BY customer_id, order_month
), active_before AS (
    SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active
), months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month
    FROM active
)
SELECT order_month, count(first_month) AS active_customers,
       count(*) FILTER (first_month = order_month) AS new_customers,
       count(first_month) FILTER (was_active) AS retained_customers,
       count(*) FILTER (first_month < order_month AND was_active IS NULL) AS reactivated_customers,
       count(was_active) FILTER (first_month IS NULL) AS lapsed_customers
FROM months LEFT JOIN (FROM active FULL JOIN active_before USING (customer_id, order_month)) USING (order_month)
GROUP BY order_month
