-- missing_ranked: reference result in DuckDB SQL over the tables registered as views.
WITH keyed AS (
  SELECT f.*, (CASE WHEN regexp_full_match(trim(f.state), '[0-9]+') THEN format('{:02d}', CAST(trim(f.state) AS HUGEINT)) END) AS state_code, (CASE WHEN regexp_full_match(trim(f.district), '[0-9]+') THEN format('{:02d}', CAST(trim(f.district) AS HUGEINT)) END) AS district_code,
         (CASE WHEN (CASE WHEN NOT isnan(TRY_CAST(trim(f.year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.year) AS DOUBLE)) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(f.month), '[0-9]+') THEN TRY_CAST(trim(f.month) AS INTEGER) ELSE (CASE lower(trim(f.month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END) BETWEEN 1 AND 12 AND (CASE WHEN NOT isnan(TRY_CAST(trim(f.day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.day) AS DOUBLE)) AS INTEGER) END) BETWEEN 1 AND 31 THEN format('{:04d}-{:02d}-{:02d}', (CASE WHEN NOT isnan(TRY_CAST(trim(f.year) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.year) AS DOUBLE)) AS INTEGER) END), (CASE WHEN regexp_full_match(trim(f.month), '[0-9]+') THEN TRY_CAST(trim(f.month) AS INTEGER) ELSE (CASE lower(trim(f.month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) END), (CASE WHEN NOT isnan(TRY_CAST(trim(f.day) AS DOUBLE)) THEN TRY_CAST(trunc(TRY_CAST(trim(f.day) AS DOUBLE)) AS INTEGER) END)) END) AS iso_date
  FROM fact_rows f
),
files AS (SELECT DISTINCT path FROM file_inventory),
dates AS (
  SELECT DISTINCT path, (CASE WHEN year IS NOT NULL AND (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IS NOT NULL AND day IS NOT NULL THEN format('{:04d}-{:02d}-{:02d}', year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END), day) END) AS iso_date FROM date_rows
),
labelled AS (
  SELECT k.*,
    CASE WHEN k.state_code IS NULL OR k.district_code IS NULL
              OR NOT EXISTS (SELECT 1 FROM files x WHERE x.path = 'muhurat_dates/' || k.state_code || '/' || k.district_code || '.csv')
         THEN 'missing'
         WHEN EXISTS (SELECT 1 FROM dates d WHERE d.path = 'muhurat_dates/' || k.state_code || '/' || k.district_code || '.csv'
                      AND d.iso_date = k.iso_date) THEN '1'
         ELSE '0' END AS label
  FROM keyed k
),
miss AS (
  SELECT state_code, district_code, count(*)::BIGINT AS rows FROM labelled WHERE label = 'missing' GROUP BY 1, 2
),
missing_by_entity AS (
  SELECT state_code, district_code, rows,
         CAST(row_number() OVER (ORDER BY rows DESC, state_code ASC NULLS FIRST, district_code ASC NULLS FIRST) AS INTEGER) AS rank,
         100.0 * rows / sum(rows) OVER () AS pct
  FROM miss
)
SELECT 'muhurat_dates/' || state_code || '/' || district_code || '.csv' AS path, rows,
       CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS rank,
       format('{:.1f}%', 100.0 * rows / (SELECT sum(rows) FROM miss)) AS pct_text
FROM missing_by_entity WHERE state_code IS NOT NULL AND district_code IS NOT NULL
