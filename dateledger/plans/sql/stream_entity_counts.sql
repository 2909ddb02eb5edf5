-- stream_entity_counts: reference result in DuckDB SQL over the tables registered as views.
SELECT path, count(*)::BIGINT AS rows, max(loaded_at) AS last_loaded_at FROM date_rows GROUP BY 1
