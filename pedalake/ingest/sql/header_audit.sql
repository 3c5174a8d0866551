-- needs: era_files
SELECT file_path, schema_era, header_line, normalized, coalesce(normalized = expected, false) AS header_ok
FROM era_files
