WITH months AS (SELECT city, order_month, sum(cents) AS cents FROM dated_sales GROUP BY ALL)
SELECT m.city, m.order_month, m.cents / 100 AS revenue,
       coalesce(p.cents, 0) / 100 AS prior_month_revenue, coalesce(y.cents, 0) / 100 AS prior_year_revenue,
       (m.cents - p.cents) / nullif(p.cents, 0) AS month_growth, (m.cents - y.cents) / nullif(y.cents, 0) AS year_growth
FROM months m
LEFT JOIN months p ON p.city IS NOT DISTINCT FROM m.city AND p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.city IS NOT DISTINCT FROM m.city AND y.order_month = m.order_month - INTERVAL 12 MONTH
