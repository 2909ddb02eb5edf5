-- resume_state: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (SELECT path, year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) AS m, day FROM date_rows),
l AS (SELECT path, arg_max(year, year * 10000 + m * 100 + day) AS last_year, arg_max(m, year * 10000 + m * 100 + day) AS last_month,
             arg_max(day, year * 10000 + m * 100 + day) AS last_day FROM d WHERE m IS NOT NULL GROUP BY 1)
SELECT y.path, y.done_years, l.last_year, l.last_month, l.last_day
FROM (SELECT path, list_sort(list(DISTINCT year)) AS done_years FROM d GROUP BY 1) y LEFT JOIN l USING (path)
