WITH visits AS (
    SELECT customer_id, sold_on, sold_on - lag(sold_on) OVER (PARTITION BY customer_id ORDER BY sold_on) AS gap
    FROM customer_sales GROUP BY customer_id, sold_on
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS longest_gap,
       max(max(sold_on)) OVER () - max(sold_on) AS silent_days, silent_days > longest_gap AS overdue
FROM visits
GROUP BY customer_id
QUALIFY purchase_days >= 2
