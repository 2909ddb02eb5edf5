-- progress_counts: reference result in DuckDB SQL over the tables registered as views.
WITH ledger AS (SELECT DISTINCT trim(value) AS geoname_id FROM ledger_lines WHERE trim(value) <> ''),
w AS (SELECT trim(geoname_id) AS g FROM worklist WHERE trim(geoname_id) <> '')
SELECT count(*)::BIGINT AS all_rows, count(*) FILTER (WHERE g IN (SELECT geoname_id FROM ledger))::BIGINT AS skipped,
       count(*) FILTER (WHERE g NOT IN (SELECT geoname_id FROM ledger))::BIGINT AS active FROM w
