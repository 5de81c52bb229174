WITH days AS (
    SELECT order_id AS dated_id, min(sold_on) AS day FROM bronze
    WHERE order_id IS NOT NULL AND sold_on IS NOT NULL GROUP BY order_id
), candidates AS (
    SELECT order_id, batch_id, order_date, ingested_at::DATE AS arrived_on, own.day AS by_order,
           CASE WHEN lower.day = higher.day THEN lower.day END AS by_neighbours,
           CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}')
                THEN order_date[7:10] || '-' || order_date[4:5] || '-' || order_date[1:2]
                WHEN regexp_full_match(order_date, '\d{8}')
                THEN order_date[1:4] || '-' || order_date[5:6] || '-' || order_date[7:8] END AS respelt,
           CASE WHEN respelt >= '0001' THEN TRY_CAST(respelt AS DATE) END AS by_text
    FROM (SELECT * FROM sales WHERE sold_on IS NULL)
    LEFT JOIN days own ON own.dated_id = order_id
    ASOF LEFT JOIN days lower ON order_id > lower.dated_id
    ASOF LEFT JOIN days higher ON order_id < higher.dated_id
), judged AS (
    SELECT *, CASE WHEN by_order <= arrived_on THEN 'same_order' WHEN by_neighbours <= arrived_on THEN 'neighbours'
                   WHEN by_text <= arrived_on THEN 'text' ELSE 'none' END AS basis
    FROM candidates
)
SELECT order_id, batch_id, order_date,
       CASE basis WHEN 'same_order' THEN by_order WHEN 'neighbours' THEN by_neighbours WHEN 'text' THEN by_text
       END AS repaired_date, basis
FROM judged
