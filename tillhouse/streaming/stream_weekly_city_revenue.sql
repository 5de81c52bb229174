SELECT city, week_start, count(*) FILTER (NOT late) AS sale_count, sum(if(late, 0, cents)) / 100 AS revenue,
       count(*) FILTER (late) AS late_sales, sum(if(late, cents, 0)) / 100 AS late_revenue
FROM (SELECT *, sold_on - (isodow(sold_on) - 1)::INTEGER AS week_start,
             ingested_at >= week_start + INTERVAL 14 DAY AS late
      FROM dated_sales)
GROUP BY city, week_start
