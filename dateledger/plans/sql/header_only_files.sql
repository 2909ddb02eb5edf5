-- header_only_files: reference result in DuckDB SQL over the tables registered as views.
SELECT path, length FROM file_inventory f WHERE NOT EXISTS (SELECT 1 FROM date_rows d WHERE d.path = f.path)
