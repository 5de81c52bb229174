WITH years AS (
    SELECT product, year(sold_on) AS year, sum(quantity) AS units, sum(cents) AS cents FROM dated_sales GROUP BY ALL
), bridged AS (
    SELECT y.*, p.units AS prior_units, p.cents AS prior_cents,
           sign(y.units - p.units) * ((2 * abs(y.units - p.units) * p.cents + p.units) // (2 * p.units)) AS volume
    FROM years y JOIN years p ON p.product = y.product AND p.year = y.year - 1
)
SELECT product, year, prior_units::BIGINT AS prior_units, units::BIGINT AS units, prior_cents / 100 AS prior_revenue,
       cents / 100 AS revenue, volume / 100 AS volume_effect, (cents - prior_cents - volume) / 100 AS price_effect
FROM bridged
