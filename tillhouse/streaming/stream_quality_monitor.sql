SELECT window_start, count(*) AS row_count, count(*) FILTER (failed NOT IN ([], ['duplicate_order_id'])) AS bad_rows,
       bad_rows / row_count AS bad_share, 20 * bad_rows > row_count AS alert
FROM (SELECT failed, ingested_at::DATE - unnest(range(7))::INTEGER AS window_start FROM checked_bronze)
GROUP BY window_start
