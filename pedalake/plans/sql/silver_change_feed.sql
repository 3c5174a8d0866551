-- needs: judged_copies
-- Rebuilds the whole of silver as of every load and compares successive states.
WITH loads AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_date
    FROM (SELECT DISTINCT ingestion_timestamp::DATE AS load_date FROM judged_copies WHERE load_date IS NOT NULL)
),
states AS (
    SELECT * EXCLUDE (source_file, ingestion_timestamp, copy_no, reasons)
    FROM loads JOIN judged_copies ON ingestion_timestamp::DATE <= load_date
    QUALIFY copy_no = min(copy_no) OVER (PARTITION BY load_date, ride_id) AND len(reasons) = 0
),
packed AS (
    SELECT load_date, next_date, [ride_id] AS ride, struct_pack(*COLUMNS(* EXCLUDE (load_date, next_date))) AS state
    FROM states
)
SELECT
    load_date,
    ride[1] AS ride_id,
    CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END AS change_type,
    coalesce(later, earlier)['started_at'] AS started_at,
    coalesce(later, earlier)['end_station_id'] AS end_station_id,
    coalesce(later, earlier)['trip_duration_seconds'] AS trip_duration_seconds
FROM (SELECT load_date, ride, state AS later FROM packed)
FULL JOIN (SELECT next_date AS load_date, ride, state AS earlier FROM packed WHERE next_date IS NOT NULL)
    USING (load_date, ride)
WHERE earlier IS DISTINCT FROM later
