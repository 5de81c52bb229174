WITH banded AS (
    SELECT *, if(isfinite(min_price), min_price, '-inf') AS low, if(isfinite(max_price), max_price, 'inf') AS high
    FROM sales JOIN known_products USING (product)
), shifted AS (
    SELECT *, (if(amount < low, price * 10, price // 10) + 5000000000000000) // 10000000000000000 AS proposed_cents
    FROM banded WHERE amount NOT BETWEEN low AND high
)
SELECT order_id, product, quantity, amount, proposed_cents / 100 AS proposed_amount,
       (proposed_cents * quantity - cents) / 100 AS value_change
FROM shifted
WHERE proposed_cents > 0 AND proposed_amount BETWEEN low AND high
