WITH steps AS (
    SELECT *, (customer_id, product, city, amount, quantity, order_date) AS state,
           lag(state) OVER timeline AS state_before, lag(change_type) OVER timeline AS type_before,
           coalesce(type_before <> 'delete', order_id IN (SELECT order_id FROM bronze), false) AS existed
    FROM changes
    WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT date_trunc('month', changed_at)::DATE AS change_month, change_type,
       CASE WHEN change_type = 'insert' THEN if(existed, 'already_exists', 'ok')
            WHEN type_before = 'delete' THEN 'deleted_order'
            WHEN NOT existed THEN 'unknown_order'
            WHEN change_type <> 'delete' AND state IS NOT DISTINCT FROM state_before THEN 'no_effect'
            ELSE 'ok' END AS finding,
       count(DISTINCT change_id) AS changes, count(*) AS deliveries
FROM steps JOIN (SELECT change_id FROM sales_changes) USING (change_id)
GROUP BY ALL
