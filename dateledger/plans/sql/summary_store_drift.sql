-- summary_store_drift: reference result in DuckDB SQL over the tables registered as views.
WITH docs AS (SELECT body FROM summary_docs WHERE snapshot_id = (SELECT max(snapshot_id) FROM summary_docs)),
e AS (
  SELECT unnest(map_entries(json_transform(body, '{"x": "MAP(VARCHAR, BIGINT)"}')."x")) AS kv
  FROM (SELECT '{"x": ' || body || '}' AS body FROM docs)
),
entries AS (
  SELECT kv.key AS key, kv.value::BIGINT AS count,
         trim(string_split(kv.key, '/')[1]) AS s, trim(string_split(kv.key, '/')[2]) AS d
  FROM e
),
codes AS (
  SELECT DISTINCT trim(state_name) AS s, trim(district_name) AS d,
         CASE WHEN length(trim(state_code)) < 2 THEN lpad(trim(state_code), 2, '0') ELSE trim(state_code) END AS state_code,
         CASE WHEN length(trim(district_code)) < 2 THEN lpad(trim(district_code), 2, '0') ELSE trim(district_code) END AS district_code
  FROM district_codes
  WHERE regexp_full_match(trim(state_code), '[0-9]+') AND regexp_full_match(trim(district_code), '[0-9]+')
),
per_file AS (
  SELECT path, count(*) AS n_rows,
         count(DISTINCT (year, (CASE lower(trim(month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3
           WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
           WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END), day)) AS n_dates
  FROM date_rows GROUP BY path
),
keyed AS (
  SELECT e.key, e.count, c.state_code, c.district_code,
         CASE WHEN c.district_code IS NOT NULL
              THEN 'muhurat_dates/' || c.state_code || '/' || c.district_code || '.csv' END AS path
  FROM entries e LEFT JOIN codes c ON c.s = e.s AND c.d = e.d
)
SELECT k.key, k.count, k.state_code, k.district_code, k.path,
       coalesce(f.n_rows, 0)::BIGINT AS stored_rows, coalesce(f.n_dates, 0)::BIGINT AS distinct_dates,
       (CASE WHEN k.district_code IS NOT NULL THEN k.count - coalesce(f.n_rows, 0) END)::BIGINT AS drift,
       CASE WHEN k.district_code IS NULL THEN 'no_code'
            WHEN k.count - coalesce(f.n_rows, 0) = 0 THEN 'matches'
            WHEN k.count - coalesce(f.n_rows, 0) > 0 THEN 'more_in_summary'
            ELSE 'more_stored' END AS status
FROM keyed k LEFT JOIN per_file f ON f.path = k.path
