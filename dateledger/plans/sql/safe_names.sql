-- safe_names: reference result in DuckDB SQL over the tables registered as views.
SELECT DISTINCT state, district, regexp_replace(state, '[<>:"/\\|?*]', '_', 'g') AS safe_state,
  regexp_replace(district, '[<>:"/\\|?*]', '_', 'g') AS safe_district, replace(district, ' ', '_') AS underscored_district FROM worklist
