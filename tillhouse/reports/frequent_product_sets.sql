WITH items AS (
    SELECT *, max(basket) OVER () AS total
    FROM (SELECT dense_rank() OVER (ORDER BY customer_id, sold_on) AS basket, product FROM basket_items)
), twos AS (
    SELECT basket, s.total, s.product AS a, i.product AS b, count(*) OVER (PARTITION BY s.product, i.product) AS baskets
    FROM items s JOIN items i USING (basket) WHERE i.product > s.product
    QUALIFY baskets >= 3 AND 1000 * baskets >= s.total
), threes AS (
    SELECT s.basket, s.total, s.a, s.b, t.b AS c, count(*) OVER (PARTITION BY s.a, s.b, t.b) AS n
    FROM twos s JOIN twos t ON t.basket = s.basket AND t.a = s.b
    QUALIFY n >= 3 AND 1000 * n >= s.total
), found AS (
    SELECT DISTINCT [a, b] AS products, baskets, total FROM twos
    UNION ALL SELECT DISTINCT [a, b, c], n, total FROM threes
    UNION ALL SELECT [s.a, s.b, s.c, t.b], count(*), s.total
    FROM threes s JOIN twos t ON t.basket = s.basket AND t.a = s.c
    GROUP BY s.a, s.b, s.c, t.b, s.total HAVING count(*) >= 3 AND 1000 * count(*) >= s.total
)
SELECT products, len(products) AS set_size, baskets, baskets / total AS support FROM found
