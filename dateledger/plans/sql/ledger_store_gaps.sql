-- ledger_store_gaps: reference result in DuckDB SQL over the tables registered as views.
WITH ids AS (SELECT DISTINCT trim(value) AS geoname_id FROM ledger_lines WHERE trim(value) <> ''),
names AS (
  SELECT DISTINCT trim(geoname_id) AS geoname_id, trim(state) AS state, trim(district) AS district
  FROM worklist WHERE trim(geoname_id) <> ''
),
ordered_codes AS (SELECT *, row_number() OVER () AS file_pos FROM district_codes),
codes AS (
  SELECT DISTINCT trim(state_name) AS state, trim(district_name) AS district,
         CASE WHEN length(trim(state_code)) < 2 THEN lpad(trim(state_code), 2, '0') ELSE trim(state_code) END AS state_code,
         CASE WHEN length(trim(district_code)) < 2 THEN lpad(trim(district_code), 2, '0') ELSE trim(district_code) END AS district_code
  FROM ordered_codes
  WHERE regexp_full_match(trim(state_code), '[0-9]+') AND regexp_full_match(trim(district_code), '[0-9]+')
),
pk AS (
  SELECT CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder,
         regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 1) AS stem,
         nullif(regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 2), '') AS gid
  FROM file_inventory WHERE path LIKE '%.csv'
),
spelled AS (
  SELECT DISTINCT gid FROM pk
  WHERE gid IS NOT NULL
    AND NOT coalesce(regexp_full_match(folder, '[0-9]{2}') AND regexp_full_match(stem, '[0-9]{2}'), false)
),
d AS (
  SELECT i.geoname_id, n.state, n.district, c.state_code, c.district_code,
         CASE WHEN c.district_code IS NOT NULL
              THEN 'muhurat_dates/' || c.state_code || '/' || c.district_code || '.csv' END AS path
  FROM ids i LEFT JOIN names n ON n.geoname_id = i.geoname_id
  LEFT JOIN codes c ON c.state = n.state AND c.district = n.district
),
marked AS (
  SELECT d.*,
         d.path IN (SELECT path FROM file_inventory) AS listed,
         EXISTS (SELECT 1 FROM date_rows r WHERE r.path = d.path) AS has_rows,
         d.geoname_id IN (SELECT gid FROM spelled) AS has_spelled
  FROM d
),
gaps AS (
  SELECT geoname_id, state, district, state_code, district_code, path,
         CASE WHEN state IS NULL THEN 'no_worklist_row'
              WHEN district_code IS NULL THEN 'no_code'
              WHEN listed AND NOT has_rows THEN 'header_only'
              WHEN NOT listed AND has_spelled THEN 'spelled_file_only'
              WHEN NOT listed THEN 'no_file' END AS status
  FROM marked
)
SELECT * FROM gaps WHERE status IS NOT NULL
