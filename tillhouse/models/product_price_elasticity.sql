SELECT product, count(*) AS sale_count, regr_slope(ln(quantity), ln(amount)) AS elasticity,
       regr_intercept(ln(quantity), ln(amount)) AS intercept, regr_r2(ln(quantity), ln(amount)) AS r_squared
FROM sales JOIN known_products USING (product)
WHERE if(isfinite(min_price), amount >= min_price, true) AND if(isfinite(max_price), amount <= max_price, true)
GROUP BY product
HAVING count(*) >= 30 AND count(DISTINCT amount) >= 2 AND count(DISTINCT quantity) >= 2
