-- active_worklist: reference result in DuckDB SQL over the tables registered as views.
WITH ledger AS (SELECT DISTINCT trim(value) AS geoname_id FROM ledger_lines WHERE trim(value) <> ''),
active AS (
  SELECT state, district, trim(geoname_id) AS geoname_id FROM worklist
  WHERE trim(geoname_id) <> '' AND trim(geoname_id) NOT IN (SELECT geoname_id FROM ledger)
)
SELECT * FROM active
