WITH days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS arrival_day
    FROM (SELECT min(ingested_at)::DATE AS first_day,
                 greatest(max(ingested_at), (SELECT max(changed_at) FROM changes))::DATE AS last_day
          FROM bronze)
), volumes AS (
    SELECT arrival_day, count(batch_id) AS row_count
    FROM days LEFT JOIN bronze ON ingested_at::DATE = arrival_day GROUP BY ALL
), compared AS (
    SELECT *, (SELECT median(row_count) FROM volumes earlier
               WHERE volumes.arrival_day - earlier.arrival_day IN (7, 14, 21, 28) HAVING count(*) = 4) AS usual_rows
    FROM volumes
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN usual_rows IS NULL THEN 'no_history'
               WHEN row_count < usual_rows / 2 THEN 'low'
               WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM compared
