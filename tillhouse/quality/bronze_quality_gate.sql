WITH checks(check_no, expectation, column_name, failure) AS (
    VALUES (1, 'not_null', 'order_id', 'null_order_id'), (2, 'unique', 'order_id', 'duplicate_order_id'),
           (3, 'not_null', 'amount', 'null_amount'), (4, 'positive', 'amount', 'nonpositive_amount'),
           (5, 'positive', 'quantity', 'nonpositive_quantity'), (6, 'in_set', 'city', 'unknown_city'),
           (7, 'in_set', 'product', 'unknown_product')
)
SELECT check_no::BIGINT AS check_no, expectation, column_name, (SELECT count(*) FROM bronze) AS element_count,
       count(found) AS unexpected_count, count(found) = 0 AS success
FROM checks LEFT JOIN (SELECT unnest(failed) AS found FROM checked_bronze) ON found = failure
GROUP BY check_no, expectation, column_name
