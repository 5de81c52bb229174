SELECT batch_id,
       CASE WHEN max(ingested_at) < '2025-01-01' THEN 1 WHEN max(ingested_at) < '2025-07-01' THEN 2
            ELSE 3 END::BIGINT AS run_no,
       count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM bronze
GROUP BY batch_id
