SELECT strftime(date, '%Y%m%d')::INTEGER AS date_key, date, year(date)::INTEGER AS year,
       quarter(date)::INTEGER AS quarter, month(date)::INTEGER AS month, strftime(date, '%b') AS month_name,
       day(date)::INTEGER AS day, dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend
FROM calendar
