-- entity_date_stats: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (SELECT path, year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) AS m, day FROM date_rows)
SELECT path, count(*)::BIGINT AS rows, count(DISTINCT (year, m, day))::BIGINT AS n_dates, min(year) AS min_year, max(year) AS max_year,
       list_sort(list(DISTINCT (CASE WHEN year IS NOT NULL AND m IS NOT NULL AND day IS NOT NULL THEN format('{:04d}-{:02d}-{:02d}', year, m, day) END)) FILTER (WHERE m IS NOT NULL))[1:5] AS first_dates
FROM d GROUP BY 1
