SELECT unnest(['sales_clean', 'sales_aggregated']) AS table_name,
       unnest([count(*), count(DISTINCT (city, product))]) AS row_count, unnest([9, 6])::BIGINT AS column_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, coalesce(sum(cents), 0) / 100 AS total_revenue
FROM sales
