WITH cells AS (
    SELECT province, category, sum(cents) AS cents
    FROM (SELECT cents, (SELECT min(province) FROM known_cities k WHERE upper(k.city) = s.city) AS province,
                 (SELECT category FROM known_products k WHERE k.product = s.product) AS category
          FROM sales s)
    GROUP BY ALL
)
SELECT province, category, cents / 100 AS revenue,
       cents / nullif(sum(cents) OVER (PARTITION BY province), 0) AS province_share,
       province_share / nullif(sum(cents) OVER (PARTITION BY category) / nullif(sum(cents) OVER (), 0), 0) AS mix_index
FROM cells
