-- code_padding: reference result in DuckDB SQL over the tables registered as views.
SELECT row_id, (CASE WHEN regexp_full_match(trim(state), '[0-9]+') THEN format('{:02d}', CAST(trim(state) AS HUGEINT)) END) AS state_code, (CASE WHEN regexp_full_match(trim(district), '[0-9]+') THEN format('{:02d}', CAST(trim(district) AS HUGEINT)) END) AS district_code FROM fact_rows
