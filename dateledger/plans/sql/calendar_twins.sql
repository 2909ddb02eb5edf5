-- calendar_twins: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (
  SELECT string_split(path, '/')[-2] AS folder,
         regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 1) AS stem, year, month, day FROM date_rows),
sets AS (
SELECT DISTINCT folder AS state_code, stem AS district_code, (CASE WHEN year IS NOT NULL AND (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IS NOT NULL AND day IS NOT NULL THEN format('{:04d}-{:02d}-{:02d}', year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END), day) END) AS iso_date
FROM d WHERE regexp_full_match(folder, '[0-9]{2}') AND regexp_full_match(stem, '[0-9]{2}')
),
own AS (SELECT state_code, district_code, count(*) AS dates FROM sets WHERE iso_date IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.state_code, a.district_code, b.state_code AS twin_state_code, b.district_code AS twin_district_code, count(*) AS shared
  FROM sets a JOIN sets b USING (iso_date)
  WHERE a.state_code <> b.state_code OR a.district_code <> b.district_code GROUP BY ALL
),
scored AS (
  SELECT p.*, p.shared / (a.dates + b.dates - p.shared) AS similarity
  FROM pairs p JOIN own a USING (state_code, district_code)
  JOIN own b ON b.state_code = p.twin_state_code AND b.district_code = p.twin_district_code
),
best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (
    PARTITION BY state_code, district_code ORDER BY similarity DESC, twin_state_code, twin_district_code) = 1
)
SELECT state_code, district_code, dates, twin_state_code, twin_district_code,
       coalesce(shared, 0)::BIGINT AS shared, coalesce(similarity, 0)::DOUBLE AS similarity
FROM own LEFT JOIN best USING (state_code, district_code)
