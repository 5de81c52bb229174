WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(cents) OVER best_first AS so_far,
           sum(cents) OVER () AS total
    FROM (SELECT product, sum(cents) AS cents FROM sales WHERE product IS NOT NULL GROUP BY product)
    WINDOW best_first AS (ORDER BY cents DESC, product)
)
SELECT product, cents / 100 AS revenue, revenue_rank, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A' WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
