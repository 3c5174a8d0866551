-- needs: header_audit, data_lines
SELECT file_path AS source_file, header_audit.schema_era, count(line_no) AS row_count, header_ok
FROM header_audit LEFT JOIN data_lines USING (file_path)
GROUP BY ALL
