WITH effects AS (
    SELECT city, sold_on, cents AS original, 0 AS corrected, order_id IN (SELECT order_id FROM changes) AS removed,
           false AS added
    FROM sales
    UNION ALL SELECT city, sold_on, 0, cents, false, change_id IS NOT NULL FROM corrected_sales
)
SELECT city, date_trunc('month', sold_on)::DATE AS order_month,
       count(*) FILTER (removed) AS removed_sales, count(*) FILTER (added) AS added_sales,
       sum(original) / 100 AS original_revenue, sum(corrected) / 100 AS corrected_revenue,
       (sum(corrected) - sum(original)) / 100 AS revenue_change
FROM effects GROUP BY ALL
