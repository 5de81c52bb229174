WITH RECURSIVE versions AS (
    SELECT DISTINCT order_id, customer_id, product, city, amount, quantity, order_date FROM bronze
), links AS (
    SELECT DISTINCT a.order_id AS here, b.order_id AS there
    FROM versions a JOIN versions b USING (customer_id, product, city, amount, quantity, order_date)
    WHERE a.order_id <> b.order_id
), reachable(order_id, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT order_id, there FROM reachable JOIN links ON here = other
)
SELECT order_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY order_id
