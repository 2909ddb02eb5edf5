-- date_keys: reference result in DuckDB SQL over the tables registered as views.
SELECT row_id, (CASE WHEN NOT isnan(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) END) AS year_num, (CASE WHEN regexp_full_match(trim(month), '[0-9]+') THEN TRY_CAST(trim(month) AS INTEGER) ELSE (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END) AS month_num, (CASE WHEN NOT isnan(TRY_CAST(trim(day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(day) AS DOUBLE)) AS INTEGER) END) AS day_num,
  (CASE WHEN (CASE WHEN NOT isnan(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(month), '[0-9]+') THEN TRY_CAST(trim(month) AS INTEGER) ELSE (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END) BETWEEN 1 AND 12 AND (CASE WHEN NOT isnan(TRY_CAST(trim(day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(day) AS DOUBLE)) AS INTEGER) END) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', (CASE WHEN NOT isnan(TRY_CAST(trim(year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(year) AS DOUBLE)) AS INTEGER) END), (CASE WHEN regexp_full_match(trim(month), '[0-9]+') THEN TRY_CAST(trim(month) AS INTEGER) ELSE (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END), (CASE WHEN NOT isnan(TRY_CAST(trim(day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(day) AS DOUBLE)) AS INTEGER) END)) END) AS iso_date FROM fact_rows
