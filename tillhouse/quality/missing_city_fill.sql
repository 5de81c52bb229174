WITH votes AS (
    SELECT customer_id, city, sum(count(*)) OVER (PARTITION BY customer_id) AS evidence, count(*) / evidence AS share
    FROM sales WHERE city IS NOT NULL GROUP BY customer_id, city
)
SELECT order_id, s.customer_id, order_date, v.city AS filled_city, v.share AS confidence,
       coalesce((SELECT max(evidence) FROM votes WHERE customer_id = s.customer_id), 0)::BIGINT AS evidence_rows
FROM sales s LEFT JOIN votes v ON v.customer_id = s.customer_id AND v.share > 0.5
WHERE s.city IS NULL
