WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS holding FROM basket_items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_baskets,
       count(*) / a.holding AS confidence_a_to_b, count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT (customer_id, sold_on)) FROM items) / a.holding / b.holding AS lift
FROM items a JOIN items b USING (customer_id, sold_on)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
HAVING count(*) >= 3
