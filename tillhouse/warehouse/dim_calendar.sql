WITH days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT year(sold_on) AS y FROM dated_sales)
)
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS calendar_date, year(d) AS year, quarter(d) AS quarter,
       month(d) AS month, day(d) AS day, dayname(d) AS day_of_week, isoyear(d) AS iso_year, week(d) AS iso_week,
       isodow(d) >= 6 AS is_weekend, count(sold_on) AS sale_count
FROM days LEFT JOIN dated_sales ON sold_on = d
GROUP BY d
