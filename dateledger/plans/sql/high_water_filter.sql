-- high_water_filter: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (SELECT *, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) AS month_num FROM date_rows),
mark AS (SELECT path, arg_max(year, year * 10000 + month_num * 100 + day) AS my, arg_max(month_num, year * 10000 + month_num * 100 + day) AS mm,
                arg_max(day, year * 10000 + month_num * 100 + day) AS md
         FROM d WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00' AND month_num IS NOT NULL GROUP BY 1)
SELECT d.path, d.year, d.month, d.day, d.loaded_at, d.month_num FROM d LEFT JOIN mark m USING (path)
WHERE d.loaded_at >= TIMESTAMP '2024-07-01 00:00:00' AND coalesce(m.my IS NULL OR d.year > m.my OR (d.year = m.my AND (d.month_num > m.mm OR (d.month_num = m.mm AND d.day > m.md))), false)
