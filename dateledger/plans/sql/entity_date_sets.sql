-- entity_date_sets: reference result in DuckDB SQL over the tables registered as views.
WITH d AS (
  SELECT string_split(path, '/')[-2] AS folder,
         regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 1) AS stem, year, month, day FROM date_rows)
SELECT DISTINCT folder AS state_code, stem AS district_code, (CASE WHEN year IS NOT NULL AND (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IS NOT NULL AND day IS NOT NULL THEN format('{:04d}-{:02d}-{:02d}', year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END), day) END) AS iso_date
FROM d WHERE regexp_full_match(folder, '[0-9]{2}') AND regexp_full_match(stem, '[0-9]{2}')
