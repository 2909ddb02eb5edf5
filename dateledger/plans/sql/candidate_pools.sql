-- candidate_pools: reference result in DuckDB SQL over the tables registered as views.
WITH ordered_codes AS (SELECT *, row_number() OVER () AS file_pos FROM district_codes),
clean AS (
  SELECT CAST(row_number() OVER (ORDER BY file_pos) AS BIGINT) AS pos,
         CASE WHEN length(trim(state_code)) < 2 THEN lpad(trim(state_code), 2, '0') ELSE trim(state_code) END AS state_code,
         trim(state_name) AS state_name,
         CASE WHEN length(trim(district_code)) < 2 THEN lpad(trim(district_code), 2, '0') ELSE trim(district_code) END AS district_code,
         trim(district_name) AS district_name
  FROM ordered_codes
  WHERE regexp_full_match(trim(state_code), '[0-9]+') AND regexp_full_match(trim(district_code), '[0-9]+')
)
SELECT state_code, count(*)::BIGINT AS n, array_to_string(list_sort(list(district_name)), ', ') AS names FROM clean GROUP BY 1
