-- needs: era_files
SELECT
    *,
    [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM (
    SELECT * EXCLUDE (all_lines), unnest(all_lines) AS line_text, generate_subscripts(all_lines, 1) AS line_no
    FROM era_files
)
WHERE trim(line_text, E' \t') <> ''
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_path)
