-- summary_entries: reference result in DuckDB SQL over the tables registered as views.
WITH e AS (
  SELECT snapshot_id, unnest(map_entries(json_transform(body, '{"x": "MAP(VARCHAR, BIGINT)"}')."x")) AS kv
  FROM (SELECT snapshot_id, '{"x": ' || body || '}' AS body FROM summary_docs)
)
SELECT snapshot_id, kv.key AS key, string_split(kv.key, '/')[1] AS state, string_split(kv.key, '/')[2] AS district,
       string_split(kv.key, '/')[3] AS gid, kv.value::BIGINT AS count FROM e
