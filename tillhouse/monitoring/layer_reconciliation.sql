WITH delivered AS (
    SELECT upper(city) AS city, count(*) AS bronze_rows FROM bronze GROUP BY upper(city)
), kept AS (
    SELECT city, cents, city IS NOT NULL AND product IS NOT NULL AND sold_on IS NOT NULL AS in_star FROM sales
)
SELECT d.city, bronze_rows, bronze_rows - count(cents) AS dropped_rows, count(cents) AS silver_rows,
       coalesce(sum(cents), 0) / 100 AS silver_revenue, count(*) FILTER (in_star) AS star_rows,
       coalesce(sum(cents) FILTER (in_star), 0) / 100 AS star_revenue
FROM delivered d LEFT JOIN kept k ON d.city IS NOT DISTINCT FROM k.city
GROUP BY d.city, bronze_rows
