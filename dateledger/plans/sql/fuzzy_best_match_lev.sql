-- fuzzy_best_match_lev: reference result in DuckDB SQL over the tables registered as views.
WITH ordered_codes AS (SELECT *, row_number() OVER () AS file_pos FROM district_codes),
clean AS (
  SELECT CAST(row_number() OVER (ORDER BY file_pos) AS BIGINT) AS pos,
         CASE WHEN length(trim(state_code)) < 2 THEN lpad(trim(state_code), 2, '0') ELSE trim(state_code) END AS state_code,
         trim(state_name) AS state_name,
         CASE WHEN length(trim(district_code)) < 2 THEN lpad(trim(district_code), 2, '0') ELSE trim(district_code) END AS district_code,
         trim(district_name) AS district_name
  FROM ordered_codes
  WHERE regexp_full_match(trim(state_code), '[0-9]+') AND regexp_full_match(trim(district_code), '[0-9]+')
),
forms AS (
  SELECT pos, state_code, district_code, regexp_replace(lower(district_name), '[^a-z0-9]', '', 'g') AS norm_name,
         replace(lower(trim(district_name)), '&', 'and') AS report_name
  FROM clean
),
pool AS (SELECT state_code, norm_name, min(pos) AS first_pos, arg_max(district_code, pos) AS code FROM forms GROUP BY 1, 2),
pk AS (
  SELECT path,
         CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[-2] END AS folder,
         string_split(path, '/')[-1] AS file_name,
         regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 1) AS stem,
         nullif(regexp_extract(string_split(path, '/')[-1], '^(.*?)(?:_([0-9]+))?\.csv$', 2), '') AS gid
  FROM file_inventory WHERE path LIKE '%.csv'
),
path_keys AS (
  SELECT path, folder, file_name, stem, gid,
         coalesce(regexp_full_match(folder, '[0-9]{2}') AND regexp_full_match(stem, '[0-9]{2}'), false) AS coded,
         coalesce(regexp_full_match(folder, '[0-9]{2}'), false) AS state_known
  FROM pk
),
src AS (SELECT path AS source_path, folder AS state_code, regexp_replace(lower(stem), '[^a-z0-9]', '', 'g') AS src_norm
        FROM path_keys WHERE NOT regexp_full_match(file_name, '[0-9]{2}\.csv') AND folder IN (SELECT state_code FROM pool)),
scored AS (
  SELECT s.*, p.norm_name AS best_norm, p.code AS best_code,
         CASE WHEN greatest(length(s.src_norm), length(p.norm_name)) = 0 THEN 1.0
              ELSE 1.0 - levenshtein(s.src_norm, p.norm_name)::DOUBLE / greatest(length(s.src_norm), length(p.norm_name)) END AS score,
         p.first_pos
  FROM src s JOIN pool p USING (state_code))
SELECT source_path, state_code, src_norm, best_norm, best_code, score FROM (
  SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY score DESC, first_pos) AS rn FROM scored) WHERE rn = 1
