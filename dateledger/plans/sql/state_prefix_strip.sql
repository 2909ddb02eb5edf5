-- state_prefix_strip: reference result in DuckDB SQL over the tables registered as views.
SELECT geonameid, admin1, name, regexp_replace(name, '^(State of |Union Territory of )', '') AS state FROM geo_dump WHERE feature_code = 'ADM1'
