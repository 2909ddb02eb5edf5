-- page_titles: reference result in DuckDB SQL over the tables registered as views.
SELECT response_id, CASE WHEN regexp_matches(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title>') THEN regexp_extract(html, '(?is)<title(?:\s[^>]*)?>(.*?)</title>', 1) END AS title
FROM page_responses WHERE html IS NOT NULL
