WITH members AS (
    SELECT unnest(['dim_city', 'dim_product', 'dim_date']) AS dimension,
           unnest([city, product, sold_on::VARCHAR]) AS member, ingested_at < '2025-01-01' AS is_old
    FROM sales
), numbered AS (
    SELECT dimension, member,
           if(is_old, row_number() OVER (PARTITION BY dimension, is_old ORDER BY member NULLS FIRST), NULL) AS old_key,
           row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST) AS new_key
    FROM (SELECT dimension, member, bool_or(is_old) AS is_old FROM members GROUP BY ALL)
)
SELECT *, CASE WHEN old_key IS NULL THEN 'added' WHEN old_key = new_key THEN 'kept' ELSE 'moved' END AS status
FROM numbered
