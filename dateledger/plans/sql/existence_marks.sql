-- existence_marks: reference result in DuckDB SQL over the tables registered as views.
SELECT state_name, district_name, geoname_id, EXISTS (SELECT 1 FROM geo_dump g WHERE g.geonameid = r.geoname_id) AS "exists" FROM recovered_names r
