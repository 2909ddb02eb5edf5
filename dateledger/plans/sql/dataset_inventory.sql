-- dataset_inventory: reference result in DuckDB SQL over the tables registered as views.
SELECT count(*)::BIGINT AS files, coalesce(sum(length), 0)::BIGINT AS bytes,
  (SELECT count(*) FROM date_rows)::BIGINT AS data_rows, count(DISTINCT regexp_replace(path, '/[^/]*$', ''))::BIGINT AS folders
FROM file_inventory WHERE path LIKE '%.csv'
