-- path_keys: reference result in DuckDB SQL over the tables registered as views.
WITH pk AS (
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
)
SELECT * FROM path_keys
