WITH judged AS (
    SELECT *, CASE WHEN isfinite(min_price) AND amount < min_price THEN 'low'
                   WHEN isfinite(max_price) AND amount > max_price THEN 'high' END AS side,
           CASE side WHEN 'low' THEN min_price WHEN 'high' THEN max_price END AS price_limit,
           replace(price_limit::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT AS exact_limit
    FROM sales JOIN known_products USING (product)
)
SELECT order_id, product, amount, quantity, side, price_limit,
       ((abs(price - exact_limit) * quantity + 5000000000000000) // 10000000000000000) / 100 AS value_gap
FROM judged
WHERE side IS NOT NULL
