-- merge_append_dedup: reference result in DuckDB SQL over the tables registered as views.
SELECT path, year, month, day FROM date_rows WHERE loaded_at < TIMESTAMP '2024-07-01 00:00:00'
UNION ALL
SELECT path, year, month, day FROM date_rows n WHERE loaded_at >= TIMESTAMP '2024-07-01 00:00:00'
AND NOT EXISTS (SELECT 1 FROM date_rows s WHERE s.loaded_at < TIMESTAMP '2024-07-01 00:00:00' AND s.path IS NOT DISTINCT FROM n.path AND s.year IS NOT DISTINCT FROM n.year
                AND s.month IS NOT DISTINCT FROM n.month AND s.day IS NOT DISTINCT FROM n.day)
