-- needs: conformed_trips
WITH copies AS (
    SELECT
        ride_id,
        rank() OVER (PARTITION BY ride_id ORDER BY ingestion_timestamp DESC) = 1 AS is_latest,
        struct_pack(*COLUMNS(* EXCLUDE (ride_id, source_file, ingestion_timestamp, schema_era))) AS facts
    FROM conformed_trips
    WHERE ride_id IS NOT NULL
),
rides AS (
    SELECT
        ride_id,
        count(*) AS copy_count,
        count(DISTINCT facts) AS version_count,
        count(DISTINCT facts) FILTER (is_latest) > 1 AS tied
    FROM copies
    GROUP BY ride_id
),
varies AS (
    SELECT ride_id, count(DISTINCT [COLUMNS(* EXCLUDE (ride_id))]) > 1
    FROM (SELECT ride_id, unnest(facts) FROM copies)
    GROUP BY ride_id
)
SELECT ride_id, copy_count, version_count, list(fact ORDER BY fact) AS differing_columns, tied
FROM rides JOIN (FROM varies UNPIVOT (differs FOR fact IN (COLUMNS(* EXCLUDE (ride_id))))) USING (ride_id)
WHERE differs
GROUP BY ALL
