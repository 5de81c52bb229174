SELECT city, order_month, sum(if(late, 0, cents)) / 100 AS closed_revenue,
       sum(if(late, cents, 0)) / 100 AS late_revenue,
       sum(cents) / 100 AS final_revenue, count(*) FILTER (late) AS late_sales,
       late_revenue / nullif(final_revenue, 0) AS late_share
FROM (SELECT *, ingested_at >= order_month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS late FROM dated_sales)
GROUP BY city, order_month
