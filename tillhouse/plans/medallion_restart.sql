SELECT row_number() OVER (ORDER BY city NULLS FIRST) AS city_id, city AS city_name, count(*) AS fact_rows,
       sum(cents) / 100 AS fact_revenue, sum(cents) / 100 AS summary_revenue
FROM extract_sales
WHERE NOT EXISTS (FROM checked_rows WHERE origin = 'extract' AND len(failed) > 0)
  AND NOT EXISTS (FROM extract_sales WHERE order_date IS NOT NULL AND sold_on IS NULL)
GROUP BY city
QUALIFY city_name IS NOT NULL
