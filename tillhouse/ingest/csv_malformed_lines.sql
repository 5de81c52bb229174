SELECT file_id, line_no, 'bad_header' AS reason, line_text
FROM csv_lines
WHERE is_header AND line_text IS DISTINCT FROM 'order_id,customer_id,product,city,amount,quantity,order_date'
UNION ALL
SELECT file_id, line_no, reason, line_text FROM csv_sales WHERE is_standard AND reason IS NOT NULL
