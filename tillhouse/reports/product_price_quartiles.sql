SELECT product, count(*) AS sale_count, min(amount) AS min_price, quantile_cont(amount, 0.25) AS q1_price,
       quantile_cont(amount, 0.5) AS median_price, quantile_cont(amount, 0.75) AS q3_price, max(amount) AS max_price,
       sum(amount * quantity) / sum(quantity) AS weighted_price
FROM sales
GROUP BY product
