WITH expected AS (
    SELECT city,
           unnest((SELECT generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY) FROM dated_sales))::DATE AS d
    FROM known_cities
), silent AS (
    SELECT e.city, d, d - (row_number() OVER (PARTITION BY e.city ORDER BY d))::INTEGER AS stretch
    FROM expected e ANTI JOIN dated_sales s ON s.city = upper(e.city) AND s.sold_on = d
)
SELECT city, min(d) AS gap_start, max(d) AS gap_end, count(*) AS gap_days
FROM silent
GROUP BY city, stretch
HAVING count(*) >= 3
