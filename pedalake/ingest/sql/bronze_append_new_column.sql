-- needs: data_lines
SELECT
    file_path AS source_file,
    CASE WHEN normalized = list_append(expected, 'fareplan') THEN fields[14] END AS fare_plan,
    count(*) AS row_count
FROM data_lines
WHERE schema_era = 'current'
GROUP BY ALL
