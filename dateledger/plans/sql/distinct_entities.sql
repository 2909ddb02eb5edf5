-- distinct_entities: reference result in DuckDB SQL over the tables registered as views.
WITH keyed AS (
  SELECT f.*, (CASE WHEN regexp_full_match(trim(f.state), '[0-9]+') THEN format('{:02d}', CAST(trim(f.state) AS HUGEINT)) END) AS state_code, (CASE WHEN regexp_full_match(trim(f.district), '[0-9]+') THEN format('{:02d}', CAST(trim(f.district) AS HUGEINT)) END) AS district_code,
         (CASE WHEN (CASE WHEN NOT isnan(TRY_CAST(trim(f.year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.year) AS DOUBLE)) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(f.month), '[0-9]+') THEN TRY_CAST(trim(f.month) AS INTEGER) ELSE (CASE lower(trim(f.month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END) BETWEEN 1 AND 12 AND (CASE WHEN NOT isnan(TRY_CAST(trim(f.day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.day) AS DOUBLE)) AS INTEGER) END) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', (CASE WHEN NOT isnan(TRY_CAST(trim(f.year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.year) AS DOUBLE)) AS INTEGER) END), (CASE WHEN regexp_full_match(trim(f.month), '[0-9]+') THEN TRY_CAST(trim(f.month) AS INTEGER) ELSE (CASE lower(trim(f.month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END), (CASE WHEN NOT isnan(TRY_CAST(trim(f.day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.day) AS DOUBLE)) AS INTEGER) END)) END) AS iso_date
  FROM fact_rows f
)
SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT state_code, district_code FROM keyed)
