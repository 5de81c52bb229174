WITH header_columns AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM csv_lines WHERE is_header AND line_text <> ''
), usable AS (
    SELECT * FROM csv_records WHERE len(fields) = len(header_fields)
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(line_no) = 0 THEN 'string'
            WHEN bool_and(integers[column_no] IS NOT NULL) THEN 'bigint'
            WHEN bool_and(texts[column_no] IS NULL OR numbers[column_no] IS NOT NULL) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(texts[column_no]) AS value_count, count(line_no) - count(texts[column_no]) AS null_count
FROM header_columns LEFT JOIN usable USING (file_id)
GROUP BY file_id, column_no, column_name
