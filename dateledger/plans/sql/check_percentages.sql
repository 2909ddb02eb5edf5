-- check_percentages: reference result in DuckDB SQL over the tables registered as views.
WITH rec AS (SELECT *, row_number() OVER () AS file_pos FROM recovered_names),
dedup AS (
  SELECT state_name, district_name, matched_district, geoname_id FROM (
    SELECT *, row_number() OVER (PARTITION BY state_name, district_name ORDER BY file_pos) AS rn FROM rec) WHERE rn = 1
),
adm2 AS (SELECT geonameid, name AS adm2_name, admin1 FROM geo_dump WHERE feature_code = 'ADM2'),
adm1 AS (SELECT admin1, name AS official_state FROM geo_dump WHERE feature_code = 'ADM1'),
withdump AS (
  SELECT d.*, a2.adm2_name, a2.admin1, a1.official_state
  FROM dedup d LEFT JOIN adm2 a2 ON a2.geonameid = d.geoname_id LEFT JOIN adm1 a1 ON a1.admin1 = a2.admin1
),
checked AS (
  SELECT state_name, district_name, matched_district, geoname_id,
         EXISTS (SELECT 1 FROM geo_dump g WHERE g.geonameid = w.geoname_id) AS exists_in_dump,
         coalesce(regexp_replace(official_state, '^(State of |Union Territory of )', '') = state_name, false) AS state_match,
         EXISTS (SELECT 1 FROM name_lists n WHERE n.list_name = 'missing' AND n.state_name = w.state_name AND n.district_name = w.district_name) AS was_missing
  FROM withdump w
)
SELECT 'exists_in_dump' AS "check", count(*) FILTER (WHERE exists_in_dump)::BIGINT AS passing, count(*)::BIGINT AS rows, 100.0 * count(*) FILTER (WHERE exists_in_dump) / count(*) AS pct FROM checked
UNION ALL SELECT 'state_match', count(*) FILTER (WHERE state_match), count(*), 100.0 * count(*) FILTER (WHERE state_match) / count(*) FROM checked
UNION ALL SELECT 'was_missing', count(*) FILTER (WHERE was_missing), count(*), 100.0 * count(*) FILTER (WHERE was_missing) / count(*) FROM checked
