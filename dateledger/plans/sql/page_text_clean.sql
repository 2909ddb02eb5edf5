-- page_text_clean: reference result in DuckDB SQL over the tables registered as views.
SELECT response_id, CAST(length(html) AS INTEGER) AS n_chars, CAST(octet_length(encode(html)) AS INTEGER) AS n_bytes,
  CAST(length(trim(regexp_replace(html, '[\s\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}]+', ' ', 'g'))) AS INTEGER) AS clean_chars
FROM page_responses WHERE html IS NOT NULL
