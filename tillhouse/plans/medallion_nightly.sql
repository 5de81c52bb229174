WITH judged AS (
    SELECT *, if(completed_at < '2025-07-01', 1, 2) AS run FROM deliveries
), published AS (
    SELECT * FROM sales JOIN judged USING (batch_id) WHERE passed
), standing AS (
    SELECT *, min(run) OVER versions AS first_run, max(run) OVER versions AS last_run
    FROM published JOIN range(1, 3) runs(after_run) ON run <= after_run
    WINDOW versions AS (PARTITION BY after_run, order_id)
    QUALIFY row_number() OVER (versions ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT run_no,
       (SELECT count(*) FROM judged WHERE run = run_no AND passed) AS published_batches,
       (SELECT count(*) FROM judged WHERE run = run_no AND NOT passed) AS held_batches,
       count(*) FILTER (first_run = run_no) AS new_orders,
       count(*) FILTER (first_run < last_run) AS resent_orders,
       coalesce(sum(cents), 0) / 100 AS total_revenue,
       (count(*) FILTER (last_run = run_no AND city IS NULL) > 0)::BIGINT
           + (count(*) FILTER (last_run = run_no AND product IS NULL) > 0)::BIGINT AS failed_tests
FROM range(1, 3) runs(run_no) LEFT JOIN standing ON after_run = run_no
GROUP BY run_no
