SELECT row_number() OVER (ORDER BY city NULLS FIRST) AS city_id, city AS city_name
FROM sales
GROUP BY city
