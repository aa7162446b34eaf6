-- The select list that turns a well-formed record into a staged row.
invoice_id, branch, city, customer_type, gender, product_line,
try_cast(unit_price AS DECIMAL(38, 18)) AS unit_price,
try_cast(quantity AS INT) AS quantity,
try_cast(tax_5_percent AS DECIMAL(38, 18)) AS tax_5_percent,
try_cast(total AS DECIMAL(38, 18)) AS total,
try_strptime(sale_date, '%m/%d/%Y')::DATE AS sale_date,
try_cast(split_part(sale_date, '/', 2) AS INT) AS day_no,
try_cast(split_part(sale_date, '/', 1) AS INT) AS month_no,
try_cast(split_part(sale_date, '/', 3) AS INT) AS year_no,
dayname(try_strptime(sale_date, '%m/%d/%Y')) AS weekday,
strftime(try_strptime(sale_time, '%H:%M'), '%H:%M:%S') AS sale_time,
payment_method,
try_cast(cogs AS DECIMAL(38, 18)) AS cogs,
try_cast(gross_margin_percentage AS DECIMAL(38, 18)) AS gross_margin_percentage,
try_cast(gross_income AS DECIMAL(38, 18)) AS gross_income,
try_cast(rating AS DECIMAL(38, 18)) AS rating
