WITH issues(issue) AS (
    VALUES ('null_customer_id'), ('null_product'), ('null_city'), ('null_quantity'),
           ('null_order_date'), ('bad_order_date')
), found AS (
    SELECT batch_id, failed, unnest([
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN product IS NULL THEN 'null_product' END,
        CASE WHEN city IS NULL THEN 'null_city' END,
        CASE WHEN quantity IS NULL THEN 'null_quantity' END,
        CASE WHEN order_date IS NULL THEN 'null_order_date' WHEN sold_on IS NULL THEN 'bad_order_date' END]) AS issue
    FROM checked_bronze
)
SELECT issue, count(batch_id) AS row_count, count(DISTINCT batch_id) AS batch_count,
       count(*) FILTER (len(failed) = 0) AS unflagged_count
FROM issues LEFT JOIN found USING (issue)
GROUP BY issue
