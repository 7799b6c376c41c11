-- One row per day of the sales period with its ISO week.
WITH span AS (SELECT min(CAST(date_time AS DATE)) AS lo, max(CAST(date_time AS DATE)) AS hi FROM user_order_log),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_actual FROM span)
SELECT CAST(strftime(date_actual, '%Y%m%d') AS INTEGER) AS date_id, date_actual,
       CAST(weekofyear(date_actual) AS INTEGER) AS week_of_year,
       CAST(year(date_actual) AS INTEGER) AS year, CAST(month(date_actual) AS INTEGER) AS month
FROM days
