WITH effective AS (
    SELECT *, if(change_type = 'delete', NULL, (customer_id, product, city, amount, quantity, order_date)) AS state
    FROM changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT order_id, count(state) OVER timeline AS version_no, customer_id, product, city, amount, quantity, order_date,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM effective
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at, change_id)
QUALIFY change_type <> 'delete'
