-- month_numbers: reference result in DuckDB SQL over the tables registered as views.
SELECT month, (CASE WHEN regexp_full_match(trim(month), '[0-9]+') THEN TRY_CAST(trim(month) AS INTEGER) ELSE (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END) AS month_num FROM (SELECT month FROM fact_rows UNION SELECT month FROM date_rows)
