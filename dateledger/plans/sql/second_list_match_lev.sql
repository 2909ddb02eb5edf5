-- second_list_match_lev: reference result in DuckDB SQL over the tables registered as views.
WITH rec AS (SELECT *, row_number() OVER () AS file_pos FROM recovered_names),
dedup AS (
  SELECT state_name, district_name, matched_district, geoname_id FROM (
    SELECT *, row_number() OVER (PARTITION BY state_name, district_name ORDER BY file_pos) AS rn FROM rec) WHERE rn = 1
),
pool AS (SELECT DISTINCT state_name, district_name AS cand FROM name_lists WHERE list_name = 'second'),
scored AS (
  SELECT d.state_name, d.district_name, p.cand,
         CASE WHEN p.cand IS NULL THEN NULL
              WHEN greatest(length(d.matched_district), length(p.cand)) = 0 THEN 100.0
              ELSE 100.0 * (1.0 - levenshtein(d.matched_district, p.cand)::DOUBLE / greatest(length(d.matched_district), length(p.cand))) END AS score
  FROM dedup d LEFT JOIN pool p ON p.state_name = d.state_name)
SELECT state_name, district_name, cand AS best, coalesce(score, 0.0) AS score, coalesce(score, 0.0) >= 80 AS in_list FROM (
  SELECT *, row_number() OVER (PARTITION BY state_name, district_name ORDER BY score DESC NULLS LAST, cand) AS rn FROM scored) WHERE rn = 1
