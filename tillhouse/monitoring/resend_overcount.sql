WITH judged AS (
    SELECT *, order_id IS NOT NULL AND 1 < row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC, batch_id DESC, amount DESC, quantity DESC, order_date DESC NULLS LAST,
                 customer_id DESC NULLS LAST, product DESC NULLS LAST, raw_city DESC NULLS LAST) AS superseded
    FROM sales
)
SELECT city, date_trunc('month', sold_on)::DATE AS order_month, sum(cents) / 100 AS reported_revenue,
       count(*) FILTER (superseded) AS superseded_sales,
       coalesce(sum(cents) FILTER (superseded), 0) / 100 AS overcounted_revenue,
       overcounted_revenue / nullif(reported_revenue, 0) AS overcounted_share
FROM judged
GROUP BY city, order_month
