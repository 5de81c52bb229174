WITH quartiles AS (
    SELECT product, count(*) AS sale_count, quantile_cont(amount, 0.25) AS low, quantile_cont(amount, 0.75) AS high,
           greatest(pow(high / low, 3), 1.25) AS margin
    FROM sales JOIN deliveries USING (batch_id)
    WHERE passed AND product IS NOT NULL
    GROUP BY product
)
SELECT product, low / margin AS price_floor, high * margin AS price_ceiling, sale_count
FROM quartiles
WHERE sale_count >= 30
