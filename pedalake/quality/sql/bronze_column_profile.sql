WITH cells AS (
    SELECT 'trips_raw_legacy' AS table_name, *
    FROM trips_raw_legacy UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'trips_raw_current', * FROM trips_raw_current UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS uses FROM cells),
all_columns AS (
    SELECT 'trips_raw_legacy' AS table_name, column_name FROM (DESCRIBE trips_raw_legacy)
    UNION ALL
    SELECT 'trips_raw_current', column_name FROM (DESCRIBE trips_raw_current)
)
SELECT
    table_name,
    column_name,
    count(uses) AS row_count,
    count(uses) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INT AS max_length,
    first(cell ORDER BY uses DESC, cell) AS top_value,
    coalesce(max(uses), 0) AS top_count
FROM all_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
