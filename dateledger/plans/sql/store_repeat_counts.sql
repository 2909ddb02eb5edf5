-- store_repeat_counts: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (SELECT *, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) AS m FROM date_rows)
SELECT path, count(*)::BIGINT AS rows, count(DISTINCT (year, m, day))::BIGINT AS distinct_dates,
       (count(*) - count(DISTINCT (year, m, day)))::BIGINT AS repeats,
       (count(*) - count(DISTINCT (year, month, day, loaded_at)))::BIGINT AS exact_copies
FROM d GROUP BY 1
