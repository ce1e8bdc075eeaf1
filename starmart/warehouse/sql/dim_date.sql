SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, dayname(date) AS day_name,
       day(date)::INT AS day_of_month, ceil(day(date) / 7)::INT AS week_of_month,
       week(date)::INT AS week_of_year, month(date)::INT AS month, monthname(date) AS month_name,
       quarter(date)::INT AS quarter, year(date)::INT AS year, isodow(date) > 5 AS is_weekend
FROM (SELECT DATE '2016-01-01' + range::INT AS date FROM range(3000))
