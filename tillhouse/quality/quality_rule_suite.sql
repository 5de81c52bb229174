WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, text) AS copies
    FROM (SELECT unnest(['order_id', 'customer_id', 'amount', 'quantity', 'product', 'city', 'order_date'])
                     AS column_name,
                 unnest([order_id::VARCHAR, customer_id::VARCHAR, if(amount = 0, 0, amount)::VARCHAR,
                         quantity::VARCHAR, product, city, order_date]) AS text,
                 unnest([order_id, customer_id, amount, quantity]::DOUBLE[]) AS number
          FROM bronze)
), valid_rules AS (
    SELECT * FROM quality_rules
    WHERE rule_type IN ('not_null', 'unique', 'between')
          AND column_name IN ('order_id', 'customer_id', 'amount', 'quantity')
       OR rule_type IN ('not_null', 'unique', 'in_set') AND column_name IN ('product', 'city', 'order_date')
), counts AS (
    SELECT rule_id, if(rule_type = 'not_null', count(copies), count(text)) AS checked_count,
           count(copies) FILTER (CASE
               WHEN rule_type = 'not_null' THEN text IS NULL
               WHEN text IS NULL THEN false
               WHEN rule_type = 'unique' THEN copies > 1
               WHEN rule_type = 'in_set' THEN NOT coalesce(list_contains(value_set, text), false)
               ELSE NOT isnan(min_value) AND (number < min_value OR strict_min AND number = min_value)
                 OR NOT isnan(max_value) AND number > max_value END) AS unexpected_count
    FROM valid_rules LEFT JOIN cells USING (column_name)
    GROUP BY rule_id, rule_type
)
SELECT rule_id, checked_count, unexpected_count,
       CASE WHEN checked_count IS NULL THEN 'invalid'
            WHEN checked_count = 0 THEN 'pass'
            WHEN (checked_count - unexpected_count) / checked_count >= if(NOT isnan(mostly), mostly, 1) THEN 'pass'
            ELSE 'fail' END AS status
FROM quality_rules LEFT JOIN counts USING (rule_id)
