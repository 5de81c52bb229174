-- What silver_compaction must report, but for the number of files, which depends on the cluster.
SELECT date_trunc('month', sold_on)::DATE AS order_month, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count, sum(cents) / 100 AS revenue,
       count(DISTINCT ingested_at::DATE) AS arrival_days
FROM sales
GROUP BY order_month
