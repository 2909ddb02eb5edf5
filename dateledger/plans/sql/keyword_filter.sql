-- keyword_filter: reference result in DuckDB SQL over the tables registered as views.
SELECT response_id FROM page_responses WHERE html IS NOT NULL
AND (lower(html) LIKE '%auspicious%' OR lower(html) LIKE '%shubh%')
AND (lower(html) LIKE '%marriage%' OR lower(html) LIKE '%wedding%' OR lower(html) LIKE '%vivah%')
AND (lower(html) LIKE '%muhurat%' OR lower(html) LIKE '%muhurta%')
