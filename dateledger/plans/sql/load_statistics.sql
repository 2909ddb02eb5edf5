-- load_statistics: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (
  SELECT path, year, day, loaded_at,
         CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END AS m
  FROM date_rows WHERE loaded_at IS NOT NULL
),
latest AS (
  SELECT path, year, m, day FROM d WHERE m IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path, year ORDER BY m DESC, day DESC NULLS LAST) = 1
),
sums AS (
  SELECT path, year, count(*) AS rows, count(DISTINCT (coalesce(m, 0), coalesce(day, -1))) AS n_dates,
         max(loaded_at) AS last_loaded_at
  FROM d GROUP BY ALL
)
SELECT s.path, s.year, s.rows, s.n_dates, l.m AS last_month, l.day AS last_day, s.last_loaded_at
FROM sums s LEFT JOIN latest l ON s.path IS NOT DISTINCT FROM l.path AND s.year IS NOT DISTINCT FROM l.year
