SELECT * FROM unknown_names LEFT JOIN (
    SELECT * FROM near_names
    QUALIFY row_number() OVER (PARTITION BY column_name, raw_value ORDER BY distance, suggestion) = 1
) USING (column_name, raw_value)
