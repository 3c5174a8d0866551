-- needs: data_lines
SELECT
    file_path,
    line_no,
    CASE
        WHEN ltrim(line_text, chr(65279)) = header_line THEN 'repeated_header'
        WHEN len(fields) < len(expected) THEN 'too_few_fields'
        WHEN len(fields) > len(expected) THEN 'too_many_fields'
    END AS reason,
    len(fields)::INT AS field_count,
    line_text
FROM data_lines
WHERE reason IS NOT NULL
