WITH mix AS (
    SELECT order_month, product, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS share
    FROM dated_sales GROUP BY order_month, product
), earlier AS (
    SELECT (order_month + INTERVAL 1 MONTH)::DATE AS order_month, product, share FROM mix
), compared AS (
    SELECT coalesce(m.order_month, e.order_month) AS order_month, n, m.share AS now, e.share AS before
    FROM mix m FULL JOIN earlier e ON m.order_month = e.order_month AND m.product IS NOT DISTINCT FROM e.product
)
SELECT order_month, sum(n)::BIGINT AS sale_count, sum(abs(coalesce(now, 0) - coalesce(before, 0))) / 2 AS drift,
       count(*) - count(before) AS new_products, count(*) - count(now) AS vanished_products
FROM compared
WHERE order_month IN (SELECT order_month FROM mix INTERSECT SELECT order_month FROM earlier)
GROUP BY order_month
