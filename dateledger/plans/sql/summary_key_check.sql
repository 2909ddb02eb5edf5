-- summary_key_check: reference result in DuckDB SQL over the tables registered as views.
WITH e AS (
  SELECT unnest(map_entries(json_transform(body, '{"x": "MAP(VARCHAR, BIGINT)"}')."x")) AS kv
  FROM (SELECT '{"x": ' || body || '}' AS body FROM summary_docs WHERE snapshot_id = (SELECT max(snapshot_id) FROM summary_docs))
), k AS (SELECT kv.key AS key, kv.value::BIGINT AS count, string_split(kv.key, '/') AS parts FROM e)
SELECT key, count, CASE WHEN len(parts) <> 3 THEN 'parts' ELSE 'no_worklist_row' END AS reason FROM k
WHERE len(parts) <> 3 OR NOT EXISTS (SELECT 1 FROM worklist w WHERE w.state = parts[1] AND w.district = parts[2] AND trim(w.geoname_id) = parts[3])
