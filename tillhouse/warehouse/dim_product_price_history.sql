WITH RECURSIVE months AS (
    SELECT product, order_month, list_sort(list(amount))[(count(*) + 1) // 2] AS median_price, count(*) AS sale_count,
           row_number() OVER (PARTITION BY product ORDER BY order_month) AS month_no
    FROM dated_sales SEMI JOIN known_products USING (product)
    GROUP BY product, order_month
), walk AS (
    SELECT product, month_no, true AS opens, median_price AS opening FROM months WHERE month_no = 1
    UNION ALL
    SELECT m.product, m.month_no, abs(median_price - opening) > 0.05 * opening AS is_step,
           if(is_step, median_price, opening)
    FROM walk JOIN months m ON m.product = walk.product AND m.month_no = walk.month_no + 1
), steps AS (
    SELECT * FROM months JOIN walk USING (product, month_no) WHERE opens
), versions AS (
    SELECT product AS product_name, row_number() OVER history AS version_no, order_month AS valid_from,
           lead(order_month) OVER history AS valid_to, median_price AS opening_price
    FROM steps
    WINDOW history AS (PARTITION BY product ORDER BY order_month)
)
SELECT row_number() OVER (ORDER BY product_name, version_no) AS price_version_id, *,
       (SELECT sum(sale_count)::BIGINT FROM months
        WHERE product = product_name AND order_month >= valid_from AND coalesce(order_month < valid_to, true)
       ) AS sale_count
FROM versions
