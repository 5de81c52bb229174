-- Definitions that every plain SQL statement may use (DuckDB). Money is in integers: `price` counts
-- in units of 10^-18, and `cents` is a sale's value.
WITH
source_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN TRY_CAST(order_date AS DATE) END AS sold_on
    FROM (SELECT 'bronze' AS origin, * FROM bronze_sales
          UNION ALL BY NAME SELECT 'extract' AS origin, * FROM sales_extract
          UNION ALL BY NAME SELECT 'changes' AS origin, * FROM sales_changes)
),
clean_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (upper(city) AS city), source_rows.city AS raw_city,
           replace(amount::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT AS price,
           (price * quantity + 5000000000000000) // 10000000000000000 AS cents,
           cents / 100 AS total_value,
           CASE WHEN quantity >= 4 THEN 'bulk' WHEN quantity >= 2 THEN 'medium' ELSE 'single' END AS order_size
    FROM source_rows
    WHERE amount > 0 AND quantity > 0
),
bronze AS (SELECT * FROM source_rows WHERE origin = 'bronze'),
changes AS (SELECT DISTINCT * FROM source_rows WHERE origin = 'changes'),
sales AS (SELECT * FROM clean_rows WHERE origin = 'bronze'),
extract_sales AS (SELECT * FROM clean_rows WHERE origin = 'extract'),
dated_sales AS (SELECT *, date_trunc('month', sold_on)::DATE AS order_month FROM sales WHERE sold_on IS NOT NULL),
customer_sales AS (SELECT * FROM dated_sales WHERE customer_id IS NOT NULL),
basket_items AS (SELECT DISTINCT customer_id, sold_on, product FROM customer_sales WHERE product IS NOT NULL),
deciding_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_sales AS (
    SELECT * FROM sales ANTI JOIN deciding_changes USING (order_id)
    UNION ALL
    SELECT DISTINCT * FROM clean_rows
    WHERE change_id IN (SELECT change_id FROM deciding_changes WHERE change_type <> 'delete')
),
totals AS NOT MATERIALIZED (
    SELECT origin, city, product, sum(cents) / 100 AS total_revenue,
           ((sum(price) // count(*) + 5000000000000000) // 10000000000000000) / 100 AS avg_price,
           sum(quantity)::BIGINT AS total_quantity, count(order_id) AS order_count
    FROM (SELECT * FROM clean_rows UNION ALL SELECT * REPLACE ('corrected' AS origin) FROM corrected_sales)
    GROUP BY origin, city, product
),
checked_rows AS NOT MATERIALIZED (
    SELECT *, list_filter([
               CASE WHEN order_id IS NULL THEN 'null_order_id' END,
               CASE WHEN copies > 1 THEN 'duplicate_order_id' END,
               CASE WHEN amount IS NULL THEN 'null_amount' END,
               CASE WHEN amount <= 0 THEN 'nonpositive_amount' END,
               CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
               CASE WHEN city IS NOT NULL AND NOT known_city THEN 'unknown_city' END,
               CASE WHEN product IS NOT NULL AND NOT known_product THEN 'unknown_product' END
           ], lambda failure: failure IS NOT NULL) AS failed
    FROM (SELECT *, count(order_id) OVER (PARTITION BY origin, order_id) AS copies,
                 city IN (SELECT city FROM known_cities) AS known_city,
                 product IN (SELECT product FROM known_products) AS known_product
          FROM source_rows)
),
checked_bronze AS (SELECT * FROM checked_rows WHERE origin = 'bronze'),
deliveries AS (
    SELECT batch_id, max(ingested_at) AS completed_at,
           count(*) = count(DISTINCT order_id) AND bool_and(failed IN ([], ['duplicate_order_id'])) AS passed
    FROM checked_bronze GROUP BY batch_id
),
known_names(column_name, name) AS (
    SELECT 'city', city FROM known_cities UNION ALL SELECT 'product', product FROM known_products
),
unknown_names AS (
    SELECT column_name, name AS raw_value, count(*) AS row_count
    FROM (SELECT 'city', city FROM bronze UNION ALL SELECT 'product', product FROM bronze) seen(column_name, name)
    ANTI JOIN known_names USING (column_name, name) WHERE name IS NOT NULL GROUP BY ALL
),
near_names AS (
    -- DuckDB counts edits in bytes, so each character is first replaced by one byte that stands for it.
    SELECT column_name, raw_value, name AS suggestion, levenshtein(
        coalesce(array_to_string([chr(1 + coalesce(list_position(b, letter), 0)) FOR letter IN a], ''), ''),
        coalesce(array_to_string([chr(1 + list_position(b, letter)) FOR letter IN b], ''), '')) AS distance
    FROM (SELECT column_name, raw_value, name, regexp_extract_all(lower(trim(raw_value, ' ')), '(?s).') AS a,
                 regexp_extract_all(lower(trim(name, ' ')), '(?s).') AS b
          FROM unknown_names JOIN known_names USING (column_name)
          WHERE abs(length(trim(raw_value, ' ')) - length(trim(name, ' '))) <= 2)
    WHERE distance <= 2
),
csv_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
               regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),'),
               lambda f: CASE WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 3), '""', '"')
                              ELSE substr(f, 1, length(f) - 1) END) END AS fields
    FROM sales_csv_lines
),
csv_records AS (
    SELECT file_id, r.line_no, r.line_text, r.fields, h.fields AS header_fields,
           coalesce(h.line_text = 'order_id,customer_id,product,city,amount,quantity,order_date', false) AS is_standard,
           -- The spellings of a missing value.
           list_transform(r.fields, lambda f: CASE WHEN f NOT IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
               '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN f END) AS texts,
           list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, ' *[-+]?\d+ *')
                                                THEN TRY_CAST(t AS BIGINT) END) AS integers,
           list_transform(texts, lambda t: CASE WHEN regexp_full_match(t, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                                                THEN TRY_CAST(t AS DOUBLE) END) AS numbers
    FROM csv_lines r JOIN csv_lines h USING (file_id)
    WHERE h.is_header AND NOT r.is_header AND r.line_text <> ''
),
csv_sales AS (
    SELECT file_id, line_no, line_text, is_standard,
           integers[list_position(names, 'order_id')] AS order_id,
           integers[list_position(names, 'customer_id')] AS customer_id,
           texts[list_position(names, 'product')] AS product,
           texts[list_position(names, 'city')] AS city,
           numbers[list_position(names, 'amount')] AS amount,
           integers[list_position(names, 'quantity')] AS quantity,
           texts[list_position(names, 'order_date')] AS order_date,
           CASE WHEN list_position(names, 'order_id') IS NULL THEN 'bad_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN order_id IS NULL AND texts[list_position(names, 'order_id')] IS NOT NULL
                  OR customer_id IS NULL AND texts[list_position(names, 'customer_id')] IS NOT NULL
                  OR amount IS NULL AND texts[list_position(names, 'amount')] IS NOT NULL
                  OR quantity IS NULL AND texts[list_position(names, 'quantity')] IS NOT NULL THEN 'bad_number'
           END AS reason
    FROM (SELECT *, list_transform(header_fields, lambda name: lower(trim(name, ' '))) AS names FROM csv_records)
)
