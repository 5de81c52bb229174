WITH lags AS (
    SELECT date_trunc('month', ingested_at)::DATE AS arrival_month, ingested_at::DATE - sold_on AS days FROM bronze
), ranked AS (
    SELECT *, count(days) OVER (PARTITION BY arrival_month ORDER BY days) AS within,
           count(days) OVER (PARTITION BY arrival_month) AS dated
    FROM lags
)
SELECT arrival_month, count(*) AS row_count, count(*) - count(days) AS undated_rows,
       count(*) FILTER (days > 1) AS late_rows, avg(days) AS mean_lag,
       min(days) FILTER (100 * within >= 99 * dated) AS p99_lag, max(days) AS max_lag
FROM ranked
GROUP BY arrival_month
