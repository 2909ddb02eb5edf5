-- dedup_keep_first: reference result in DuckDB SQL over the tables registered as views.
WITH rec AS (SELECT *, row_number() OVER () AS file_pos FROM recovered_names),
dedup AS (
  SELECT state_name, district_name, matched_district, geoname_id FROM (
    SELECT *, row_number() OVER (PARTITION BY state_name, district_name ORDER BY file_pos) AS rn FROM rec) WHERE rn = 1
)
SELECT * FROM dedup
