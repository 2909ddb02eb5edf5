-- ledger_ids: reference result in DuckDB SQL over the tables registered as views.
WITH ledger AS (SELECT DISTINCT trim(value) AS geoname_id FROM ledger_lines WHERE trim(value) <> '')
SELECT geoname_id FROM ledger
