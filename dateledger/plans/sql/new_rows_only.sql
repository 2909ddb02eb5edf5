-- new_rows_only: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (SELECT *, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) AS month_num FROM date_rows)
SELECT n.path, n.year, n.month, n.day, n.loaded_at FROM d n WHERE n.loaded_at >= TIMESTAMP '2024-07-01 00:00:00'
AND NOT EXISTS (SELECT 1 FROM d s WHERE s.loaded_at < TIMESTAMP '2024-07-01 00:00:00' AND s.path = n.path AND s.year = n.year AND s.month_num = n.month_num AND s.day = n.day)
